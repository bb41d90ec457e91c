-- The rows of every well-named file's last edition: the current file, or else the one that bronze was loaded from.
SELECT * FROM current_files
UNION ALL BY NAME
SELECT * EXCLUDE (ingestion_timestamp, source_file, ingestion_month), substr(source_file, 17, 7) AS file_month
FROM bronze_trips
WHERE regexp_full_match(source_file, 'yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
    AND source_file NOT IN (SELECT file_name FROM raw_trips)
