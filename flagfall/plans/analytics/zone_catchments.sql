WITH RECURSIVE flows AS (
    SELECT pickup_location_id AS origin, dropoff_location_id AS target, count(*) AS trips
    FROM facts WHERE pickup_location_id <> dropoff_location_id GROUP BY ALL
), zones AS (
    SELECT location_id, first(target ORDER BY trips DESC, target) AS main_destination, coalesce(sum(trips), 0) AS trips
    FROM (SELECT origin AS location_id FROM flows UNION SELECT target FROM flows)
    LEFT JOIN flows ON origin = location_id
    GROUP BY location_id
), links AS (
    SELECT location_id AS one, main_destination AS other FROM zones
    UNION SELECT main_destination, location_id FROM zones
), reach(location_id, member) AS (
    SELECT location_id, location_id FROM zones UNION SELECT location_id, other FROM reach JOIN links ON member = one
)
SELECT here.location_id, here.main_destination, min(member) AS catchment_id, count(*) AS catchment_zones,
       sum(fellow.trips)::BIGINT AS catchment_trips
FROM zones here JOIN reach USING (location_id) JOIN zones fellow ON fellow.location_id = member
GROUP BY ALL
