SELECT * FROM ingested WHERE ingestion_month BETWEEN '2023-08' AND '2025-08'
