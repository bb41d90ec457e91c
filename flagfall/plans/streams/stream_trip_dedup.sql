SELECT DISTINCT * EXCLUDE (ingestion_timestamp, source_file, ingestion_month) FROM bronze_trips
