WITH months AS (
    SELECT strftime(first_day, '%Y-%m') AS ingestion_month
    FROM generate_series(DATE '2023-08-01', DATE '2025-08-01', INTERVAL 1 MONTH) AS series(first_day)
), files AS (
    SELECT file_month AS ingestion_month, count(*) AS size FROM published GROUP BY 1
), stored AS (
    SELECT ingestion_month, count(*) AS size, count(*) FILTER (reasons = '') AS valid FROM judged_ingested GROUP BY 1
), drift AS (
    SELECT substr(file_name, 17, 7) AS ingestion_month,
           array_to_string(list_sort(list(DISTINCT trip_column) FILTER (file_column IS NULL)), ',') AS missing,
           array_to_string(list_sort(list(DISTINCT file_column) FILTER (trip_column IS NULL)), ',') AS dropped
    FROM file_columns GROUP BY 1
)
SELECT TIMESTAMP '2025-11-01' AS run_time, ingestion_month, coalesce(files.size, 0) AS raw_rows,
       coalesce(stored.size, 0) AS ingested_rows, coalesce(stored.size, 0) AS bronze_rows,
       coalesce(valid, 0) AS fact_rows, coalesce(missing, '') AS missing_columns,
       coalesce(dropped, '') AS dropped_columns
FROM months LEFT JOIN files USING (ingestion_month) LEFT JOIN stored USING (ingestion_month)
LEFT JOIN drift USING (ingestion_month)
