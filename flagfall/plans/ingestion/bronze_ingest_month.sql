SELECT * REPLACE (TIMESTAMP '2025-07-01' AS ingestion_timestamp) FROM republished WHERE ingestion_month = '2025-04'
