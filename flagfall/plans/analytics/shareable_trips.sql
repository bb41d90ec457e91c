WITH rides AS (
    SELECT DISTINCT vendor_id, pickup_timestamp, dropoff_timestamp, pickup_location_id, dropoff_location_id,
           pickup_second, pickup_month
    FROM facts WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY pickup_location_id, dropoff_location_id ORDER BY pickup_second
                             RANGE BETWEEN 300 PRECEDING AND 300 FOLLOWING) - 1 AS partners
    FROM rides
)
SELECT pickup_month, pickup_location_id, count(*) AS trips, count(*) FILTER (partners > 0) AS shareable_trips,
       sum(partners)::BIGINT AS partner_links
FROM counted GROUP BY ALL
