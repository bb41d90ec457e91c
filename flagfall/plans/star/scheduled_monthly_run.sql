WITH stored AS (
    SELECT * FROM judged
    ANTI JOIN (SELECT file_month FROM current_files WHERE file_month = '2025-04') ON file_month = ingestion_month
    UNION ALL BY NAME SELECT * FROM judged_republished WHERE ingestion_month = '2025-04'
)
SELECT ingestion_month, count(*) AS bronze_rows, count(*) FILTER (reasons = '') AS fact_rows,
       sum(if(reasons = '', total_amount::VARCHAR::DECIMAL(10, 2), 0))::DECIMAL(20, 2) AS revenue,
       ingestion_month IS NOT DISTINCT FROM '2025-04' AS is_run_month
FROM stored GROUP BY ingestion_month
