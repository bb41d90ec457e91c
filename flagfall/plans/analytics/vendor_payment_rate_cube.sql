WITH labelled AS (
    SELECT facts.*, coalesce(v.label, '(unmapped)') AS vendor, coalesce(p.label, '(unmapped)') AS payment,
           coalesce(r.label, '(unmapped)') AS rate
    FROM facts
    LEFT JOIN code_labels v ON v.code_set = 'vendor' AND v.code = vendor_id
    LEFT JOIN code_labels p ON p.code_set = 'payment_type' AND p.code = payment_type_id
    LEFT JOIN code_labels r ON r.code_set = 'rate_code' AND r.code = rate_code_id
)
SELECT coalesce(vendor, '(all)') AS vendor_name, coalesce(payment, '(all)') AS payment_type_desc,
       coalesce(rate, '(all)') AS rate_code_desc, count(*) AS trips, sum(total_amount)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(tip_amount), 0)::DECIMAL(20, 2) AS tips, coalesce(sum(passenger_count), 0)::BIGINT AS passengers
FROM labelled GROUP BY CUBE (vendor, payment, rate) HAVING count(*) > 0
