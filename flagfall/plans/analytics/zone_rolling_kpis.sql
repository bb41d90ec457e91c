SELECT *, (sum(trips) OVER one_week)::BIGINT AS trips_7d, (sum(revenue) OVER one_week)::DECIMAL(20, 2) AS revenue_7d,
       (sum(trips) OVER four_weeks)::BIGINT AS trips_28d, (sum(revenue) OVER four_weeks)::DECIMAL(20, 2) AS revenue_28d
FROM (
    SELECT pickup_location_id, pickup_date, count(*) AS trips, sum(total_amount)::DECIMAL(20, 2) AS revenue
    FROM facts GROUP BY ALL
)
WINDOW one_week AS (PARTITION BY pickup_location_id ORDER BY pickup_date RANGE INTERVAL 6 DAYS PRECEDING),
       four_weeks AS (PARTITION BY pickup_location_id ORDER BY pickup_date RANGE INTERVAL 27 DAYS PRECEDING)
