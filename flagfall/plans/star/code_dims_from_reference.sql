WITH winners AS (
    SELECT * FROM code_mappings
    WHERE code_set IN ('vendor', 'payment_type', 'rate_code') AND code IS NOT NULL AND valid_from <= DATE '2025-11-01'
    QUALIFY row_number() OVER (PARTITION BY code_set, code ORDER BY valid_from DESC, entry_id DESC) = 1
)
SELECT code_set, code, label, valid_from, coalesce(fact_rows, 0) AS fact_rows
FROM winners LEFT JOIN code_usage USING (code_set, code)
