SELECT *, mph / max(mph) OVER (PARTITION BY borough, is_weekend) AS share_of_best
FROM (
    SELECT borough, is_weekend, pickup_hour, count(*) AS trips,
           sum(trip_distance::DOUBLE) / (sum(trip_duration_minutes::DOUBLE) / 60) AS mph
    FROM facts LEFT JOIN boroughs ON location_id = pickup_location_id
    WHERE trip_duration_minutes BETWEEN 1 AND 180 AND trip_distance <= 100
    GROUP BY ALL
)
