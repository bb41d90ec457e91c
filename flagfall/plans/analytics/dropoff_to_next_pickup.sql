WITH waits AS (
    SELECT ended.dropoff_location_id, hour(ended.dropoff_timestamp)::INTEGER AS dropoff_hour,
           hailed.pickup_second - ended.dropoff_second AS seconds
    FROM facts ended ASOF LEFT JOIN facts hailed
      ON hailed.pickup_location_id = ended.dropoff_location_id AND ended.dropoff_second < hailed.pickup_second
    WHERE ended.dropoff_location_id IS NOT NULL
)
SELECT dropoff_location_id, dropoff_hour, count(*) AS dropoffs, count(*) FILTER (seconds <= 3600) AS served,
       avg(seconds) FILTER (seconds <= 3600) AS avg_wait_seconds
FROM waits GROUP BY ALL
