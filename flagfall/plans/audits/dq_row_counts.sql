WITH files AS (
    SELECT file_month AS ingestion_month, count(*) AS raw_rows,
           count(*) FILTER (tpep_pickup_datetime IS NULL) AS null_pickup_rows,
           count(*) FILTER (strftime(tpep_pickup_datetime, '%Y-%m') <> file_month) AS stray_rows
    FROM published GROUP BY 1
)
SELECT files.*, count(reasons) AS bronze_rows, count(*) FILTER (reasons <> '') AS rejected_rows,
       count(*) FILTER (reasons = '') AS fact_rows
FROM files LEFT JOIN judged_ingested USING (ingestion_month)
GROUP BY ALL
