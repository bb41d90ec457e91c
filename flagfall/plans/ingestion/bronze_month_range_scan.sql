WITH months AS (
    SELECT strftime(first_day, '%Y-%m') AS ingestion_month
    FROM generate_series(DATE '2024-05-01', DATE '2025-02-01', INTERVAL 1 MONTH) AS series(first_day)
)
SELECT ingestion_month, count(ingestion_timestamp) AS row_count, min(tpep_pickup_datetime) AS first_pickup,
       max(tpep_pickup_datetime) AS last_pickup, count(DISTINCT tpep_pickup_datetime::DATE) AS pickup_days,
       count(ingestion_timestamp) = 0 AS is_empty
FROM months LEFT JOIN bronze_trips USING (ingestion_month)
GROUP BY ingestion_month
