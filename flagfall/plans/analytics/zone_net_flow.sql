WITH ends AS (
    SELECT pickup_location_id AS location_id, pickup_timestamp AS moment, -1 AS cabs FROM facts
    UNION ALL SELECT dropoff_location_id, dropoff_timestamp, 1 FROM facts
), hours AS (
    SELECT location_id, date_trunc('hour', moment) AS hour_start, count(*) FILTER (cabs < 0) AS departures,
           count(*) FILTER (cabs > 0) AS arrivals, sum(cabs)::BIGINT AS net_arrivals
    FROM ends WHERE location_id IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(net_arrivals) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start))::BIGINT
       AS day_balance
FROM hours
