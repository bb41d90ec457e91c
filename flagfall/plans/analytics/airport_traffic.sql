WITH ends AS (
    SELECT *, 'from' AS direction, pickup_location_id AS airport_location_id, dropoff_location_id AS other FROM facts
    UNION ALL SELECT *, 'to', dropoff_location_id, pickup_location_id FROM facts
)
SELECT airport_location_id, direction, date_trunc('week', pickup_date)::DATE AS week_start, borough AS other_borough,
       count(*) AS trips, sum(total_amount)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(airport_fee), 0)::DECIMAL(20, 2) AS airport_fees
FROM ends LEFT JOIN boroughs ON location_id = other
WHERE airport_location_id IN (SELECT LocationID FROM zone_lookup WHERE service_zone = 'Airport')
GROUP BY ALL
