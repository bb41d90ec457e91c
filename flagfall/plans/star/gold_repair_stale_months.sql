SELECT ingestion_month, status, expected_rows AS fact_rows, expected_revenue AS revenue FROM reconciled
