WITH loads AS (
    SELECT ingestion_month AS month, count(*) AS size, max(ingestion_timestamp) AS loaded_at
    FROM bronze_trips GROUP BY 1
)
SELECT layer, month, count(*) AS requests, max(received_at) AS last_requested_at,
       coalesce(max(size), 0) AS bronze_rows, max(loaded_at) AS last_loaded_at,
       count(*) FILTER (loaded_at IS NULL OR received_at > loaded_at) AS later_requests
FROM requested_months LEFT JOIN loads USING (month)
GROUP BY layer, month
