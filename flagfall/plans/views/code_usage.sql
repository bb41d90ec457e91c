-- How many facts use each code.
SELECT 'vendor' AS code_set, vendor_id AS code, count(*) AS fact_rows FROM facts GROUP BY 2
UNION ALL SELECT 'payment_type', payment_type_id, count(*) FROM facts GROUP BY 2
UNION ALL SELECT 'rate_code', rate_code_id, count(*) FROM facts GROUP BY 2
