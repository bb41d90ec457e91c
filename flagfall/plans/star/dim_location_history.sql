WITH RECURSIVE entries AS (
    SELECT NULL::DATE AS day, LocationID, Borough, Zone, service_zone, NULL::INTEGER AS merged_into FROM zone_lookup
    QUALIFY row_number() OVER (PARTITION BY LocationID ORDER BY Borough, Zone, service_zone) = 1
    UNION ALL SELECT edition_date, LocationID, Borough, Zone, service_zone, merged_into FROM zone_editions
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY edition_date, LocationID)
), days AS (
    SELECT day, row_number() OVER in_order AS edition, lead(day) OVER in_order AS next_day
    FROM (SELECT DISTINCT day FROM entries) WINDOW in_order AS (ORDER BY day NULLS FIRST)
), numbered AS (
    SELECT entries.*, edition, next_day,
           edition - row_number() OVER same_listing AS run
    FROM entries JOIN days ON entries.day IS NOT DISTINCT FROM days.day
    WINDOW same_listing AS (PARTITION BY LocationID, Borough, Zone, service_zone, merged_into ORDER BY edition)
), versions AS (
    SELECT LocationID AS location_id,
           row_number() OVER (PARTITION BY LocationID ORDER BY min(edition))::INTEGER AS version,
           Borough AS borough, Zone AS zone, service_zone, merged_into,
           first(day ORDER BY edition) AS valid_from, last(next_day ORDER BY edition) AS valid_to
    FROM numbered GROUP BY LocationID, Borough, Zone, service_zone, merged_into, run
), merges AS (
    SELECT location_id AS merged, merged_into AS successor
    FROM versions WHERE valid_to IS NULL AND merged_into IS NOT NULL
), reached(origin, reached_id) AS (
    SELECT location_id, location_id FROM versions
    UNION SELECT origin, successor FROM reached JOIN merges ON merged = reached_id
), ends AS (
    SELECT * FROM reached ANTI JOIN merges ON merged = reached_id
)
SELECT versions.*, reached_id AS current_location_id, count(pickup_date) AS pickups,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
FROM versions LEFT JOIN ends ON origin = location_id
LEFT JOIN facts ON pickup_location_id = location_id
    AND pickup_date >= coalesce(valid_from, '-infinity') AND pickup_date < coalesce(valid_to, 'infinity')
GROUP BY ALL
