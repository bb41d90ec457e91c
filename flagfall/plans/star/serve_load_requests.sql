WITH loads AS (
    SELECT layer, month, max(write_mode) AS write_mode, count(*) AS requests FROM requested_months GROUP BY ALL
), ingests AS (
    SELECT * FROM loads SEMI JOIN current_files ON file_month = month WHERE layer = 'bronze'
), stored AS (
    SELECT ingestion_month, reasons FROM judged
    ANTI JOIN ingests ON month = ingestion_month AND write_mode = 'overwrite'
    UNION ALL SELECT ingestion_month, reasons FROM judged_republished SEMI JOIN ingests ON month = ingestion_month
), sizes AS (
    SELECT ingestion_month AS month, count(*) AS size, count(*) FILTER (reasons = '') AS valid FROM stored GROUP BY 1
)
SELECT layer, month, write_mode, requests, coalesce(size, 0) AS stored_rows FROM ingests LEFT JOIN sizes USING (month)
UNION ALL SELECT layer, month, 'replace_months', requests, coalesce(valid, 0) FROM loads LEFT JOIN sizes USING (month)
WHERE layer = 'gold' AND (size IS NOT NULL OR month IN (SELECT ingestion_month FROM bronze_trips))
