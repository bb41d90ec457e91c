-- The facts of bronze after every month with a current file has been replaced by it.
SELECT * FROM facts ANTI JOIN current_files ON file_month = ingestion_month
UNION ALL SELECT * FROM republished_facts
