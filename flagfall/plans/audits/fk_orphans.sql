WITH members AS (
    SELECT code_set || '_id' AS fk_column, code AS key_value FROM code_labels
    UNION ALL SELECT unnest(['pickup_location_id', 'dropoff_location_id']), LocationID FROM zone_lookup
), used AS (
    SELECT * FROM facts UNPIVOT (
        key_value FOR fk_column IN (vendor_id, payment_type_id, rate_code_id, pickup_location_id, dropoff_location_id)
    )
)
SELECT fk_column, key_value, count(*) AS fact_rows, sum(total_amount)::DECIMAL(20, 2) AS revenue,
       min(pickup_timestamp) AS first_pickup, max(pickup_timestamp) AS last_pickup
FROM used ANTI JOIN members USING (fk_column, key_value)
GROUP BY ALL
