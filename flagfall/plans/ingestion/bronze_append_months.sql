WITH stored AS (
    SELECT * FROM bronze_trips
    UNION ALL BY NAME SELECT * FROM republished WHERE ingestion_month BETWEEN '2024-10' AND '2025-08'
)
SELECT ingestion_month, ingestion_timestamp, count(*) AS row_count,
       sum(try_cast(total_amount::VARCHAR AS DECIMAL(10, 2)))::DECIMAL(20, 2) AS amount
FROM stored GROUP BY ALL
