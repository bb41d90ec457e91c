WITH editions AS (
    SELECT *, true AS is_old FROM bronze_trips SEMI JOIN current_files ON file_month = ingestion_month
    UNION ALL BY NAME SELECT *, false AS is_old FROM republished SEMI JOIN bronze_trips USING (ingestion_month)
)
SELECT ingestion_month, * EXCLUDE (ingestion_timestamp, source_file, ingestion_month, is_old),
       count(*) FILTER (is_old) AS old_copies, count(*) FILTER (NOT is_old) AS new_copies
FROM editions GROUP BY ALL HAVING old_copies <> new_copies
