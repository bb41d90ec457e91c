WITH editions AS (
    SELECT * FROM code_mappings
    WHERE code_set IN ('vendor', 'payment_type', 'rate_code') AND code IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code_set, code, valid_from ORDER BY entry_id DESC) = 1
), spans AS (
    SELECT code_set, code, label, valid_from,
           lead(valid_from) OVER (PARTITION BY code_set, code ORDER BY valid_from) AS valid_until
    FROM editions
)
SELECT *, (
    SELECT count(*) FROM facts
    WHERE code = CASE code_set WHEN 'vendor' THEN vendor_id WHEN 'rate_code' THEN rate_code_id ELSE payment_type_id END
      AND pickup_date >= valid_from AND (valid_until IS NULL OR pickup_date < valid_until)
) AS fact_rows
FROM spans
