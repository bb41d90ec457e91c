SELECT 'dim_' || code_set AS dimension, code, label, coalesce(fact_rows, 0) AS fact_rows
FROM code_labels LEFT JOIN code_usage USING (code_set, code)
