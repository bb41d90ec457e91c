WITH starting AS (
    SELECT pickup_date_id AS date_id, count(*) AS trips, sum(total_amount) AS takings FROM facts GROUP BY 1
), ending AS (
    SELECT dropoff_date_id AS date_id, count(*) AS trips FROM facts GROUP BY 1
)
SELECT date_id, coalesce(starting.trips, 0) AS pickups, coalesce(ending.trips, 0) AS dropoffs,
       coalesce(takings, 0)::DECIMAL(20, 2) AS revenue
FROM calendar LEFT JOIN starting USING (date_id) LEFT JOIN ending USING (date_id)
