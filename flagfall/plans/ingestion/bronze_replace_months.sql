WITH replaced AS (
    SELECT DISTINCT file_month AS ingestion_month FROM current_files WHERE file_month BETWEEN '2024-09' AND '2025-08'
), stored AS (
    SELECT * FROM bronze_trips ANTI JOIN replaced USING (ingestion_month)
    UNION ALL BY NAME SELECT * FROM republished SEMI JOIN replaced USING (ingestion_month)
)
SELECT ingestion_month, ingestion_timestamp, count(*) AS row_count,
       sum(try_cast(total_amount::VARCHAR AS DECIMAL(10, 2)))::DECIMAL(20, 2) AS amount
FROM stored GROUP BY ALL
