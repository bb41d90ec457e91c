WITH homed AS (
    SELECT * EXCLUDE (source_table, file_name), strftime(tpep_pickup_datetime, '%Y-%m') AS ingestion_month
    FROM current_files WHERE ingestion_month BETWEEN '2025-02' AND '2025-08'
), regular AS (
    SELECT * EXCLUDE (file_month) FROM homed WHERE file_month = ingestion_month
), strays AS (
    SELECT * EXCLUDE (file_month) FROM homed WHERE file_month <> ingestion_month
), kinds AS (
    SELECT ingestion_month, 'regular' AS kind FROM regular
    UNION ALL SELECT ingestion_month, 'stray' FROM strays
    UNION ALL SELECT ingestion_month, 'recovered' FROM (SELECT * FROM strays EXCEPT SELECT * FROM regular)
)
SELECT ingestion_month, count(*) FILTER (kind = 'regular') AS regular_rows,
       count(*) FILTER (kind = 'stray') AS stray_rows, count(*) FILTER (kind = 'recovered') AS recovered_rows,
       count(*) FILTER (kind <> 'stray') AS stored_rows
FROM kinds GROUP BY ALL
