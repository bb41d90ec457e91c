SELECT * EXCLUDE (times), times[ceil(50 * trips / 100)::BIGINT] AS p50_seconds,
       times[ceil(90 * trips / 100)::BIGINT] AS p90_seconds, times[ceil(99 * trips / 100)::BIGINT] AS p99_seconds
FROM (
    SELECT pickup_location_id, dropoff_location_id, is_weekend, count(*) AS trips,
           list_sort(list(dropoff_second - pickup_second)) AS times
    FROM facts WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL GROUP BY ALL
)
