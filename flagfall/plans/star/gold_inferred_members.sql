SELECT table_name, member_id, count(*) AS uses
FROM (
    SELECT unnest(['dim_vendor', 'dim_payment_type', 'dim_rate_code', 'dim_location', 'dim_location']) AS table_name,
           unnest([vendor_id, payment_type_id, rate_code_id, pickup_location_id, dropoff_location_id]) AS member_id
    FROM facts
)
ANTI JOIN (
    SELECT 'dim_' || code_set AS table_name, code AS member_id FROM code_labels
    UNION ALL SELECT 'dim_location', LocationID FROM zone_lookup
) USING (table_name, member_id)
WHERE member_id IS NOT NULL
GROUP BY ALL
