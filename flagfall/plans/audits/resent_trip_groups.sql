WITH RECURSIVE points AS MATERIALIZED (
    SELECT row_number() OVER () AS id, * FROM (
        SELECT vendor_id, pickup_location_id, dropoff_location_id, total_amount, pickup_second, dropoff_second,
               count(*) AS size, min(pickup_timestamp) AS earliest, max(pickup_timestamp) AS latest
        FROM facts GROUP BY ALL
    )
), links AS MATERIALIZED (
    SELECT a.id AS one, b.id AS other
    FROM points a JOIN points b
      ON a.vendor_id IS NOT DISTINCT FROM b.vendor_id AND a.total_amount = b.total_amount
     AND a.pickup_location_id IS NOT DISTINCT FROM b.pickup_location_id
     AND a.dropoff_location_id IS NOT DISTINCT FROM b.dropoff_location_id
    WHERE abs(a.pickup_second - b.pickup_second) <= 15 AND abs(a.dropoff_second - b.dropoff_second) <= 15
), reach(id, member) AS (
    SELECT id, id FROM points UNION SELECT id, other FROM reach JOIN links ON member = one
)
SELECT vendor_id, pickup_location_id, dropoff_location_id, total_amount, min(earliest) AS first_pickup,
       max(latest) AS last_pickup, sum(size)::BIGINT AS copies,
       (total_amount * (copies - 1))::DECIMAL(20, 2) AS excess_revenue
FROM points JOIN (SELECT id, min(member) AS leader FROM reach GROUP BY id) USING (id)
GROUP BY vendor_id, pickup_location_id, dropoff_location_id, total_amount, leader
HAVING copies > 1
