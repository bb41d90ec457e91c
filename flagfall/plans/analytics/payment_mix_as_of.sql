WITH labelled AS (
    SELECT *, (
        SELECT label FROM code_mappings
        WHERE code_set = 'payment_type' AND code = payment_type_id AND valid_from <= pickup_date
        ORDER BY valid_from DESC, entry_id DESC LIMIT 1
    ) AS label
    FROM facts
)
SELECT pickup_month, payment_type_id, label, count(*) AS trips, sum(total_amount)::DECIMAL(20, 2) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_month) AS trip_share
FROM labelled GROUP BY pickup_month, payment_type_id, label
