WITH placed AS (
    SELECT *, (dayofweek(pickup_date) + 1)::INTEGER AS day_of_week,
           count(DISTINCT pickup_date) OVER (PARTITION BY dayofweek(pickup_date)) AS dates
    FROM facts LEFT JOIN boroughs ON location_id = pickup_location_id
)
SELECT borough, day_of_week, pickup_hour, count(*) AS trips, count(*) / max(dates) AS trips_per_day,
       avg(passenger_count) AS avg_passengers
FROM placed GROUP BY ALL
