WITH spellings AS (
    SELECT Borough, row_number() OVER (PARTITION BY lower(trim(Borough, ' ')) ORDER BY count(*) DESC, Borough) AS place
    FROM zone_lookup WHERE Borough IS NOT NULL GROUP BY Borough
), places AS (
    SELECT LocationID AS location_id, count(*) AS lookup_rows,
           count(DISTINCT (Borough, Zone, service_zone)) AS editions, count(Borough || Zone) AS named,
           max(place) AS worst_place,
           (SELECT count(*) FROM facts WHERE pickup_location_id = LocationID) AS pickups,
           (SELECT count(*) FROM facts WHERE dropoff_location_id = LocationID) AS dropoffs
    FROM zone_lookup LEFT JOIN spellings USING (Borough) GROUP BY LocationID
), findings AS (
    SELECT *, unnest([if(lookup_rows > 1, 'repeated', NULL), if(editions > 1, 'conflicting', NULL),
                      if(named = 0, 'unnamed', NULL), if(worst_place > 1, 'respelled_borough', NULL),
                      if(pickups + dropoffs = 0, 'unused', NULL)]) AS finding
    FROM places
)
SELECT location_id, finding, lookup_rows, pickups, dropoffs FROM findings WHERE finding IS NOT NULL
