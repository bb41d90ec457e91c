WITH monthly AS (
    SELECT pickup_month, borough, pickup_location_id, dropoff_location_id, count(*) AS trips,
           sum(total_amount)::DECIMAL(20, 2) AS revenue
    FROM facts LEFT JOIN boroughs ON location_id = pickup_location_id
    WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL GROUP BY ALL
)
SELECT pickup_month, borough, (row_number() OVER busiest)::INTEGER AS route_rank, * EXCLUDE (pickup_month, borough)
FROM monthly
WINDOW busiest AS (
    PARTITION BY pickup_month, borough ORDER BY trips DESC, revenue DESC, pickup_location_id, dropoff_location_id
)
QUALIFY route_rank <= 5
