-- Published rows as a load on 1 November 2025 stores them in bronze.
SELECT * EXCLUDE (source_table, file_name, file_month),
       TIMESTAMP '2025-11-01' AS ingestion_timestamp, file_name AS source_file, file_month AS ingestion_month
FROM $source
WHERE strftime(tpep_pickup_datetime, '%Y-%m') = file_month
