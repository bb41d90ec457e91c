SELECT pickup_location_id, dropoff_location_id, vendor_id, count(*) AS trips,
       sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM facts
WHERE pickup_timestamp >= '2024-10-01' AND pickup_timestamp < '2025-01-01' AND pickup_location_id = (
    SELECT pickup_location_id FROM facts WHERE pickup_location_id IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)
GROUP BY ALL
