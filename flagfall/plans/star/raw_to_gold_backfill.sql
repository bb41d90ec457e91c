WITH loaded AS (
    SELECT * FROM ingested WHERE ingestion_month BETWEEN '2023-08' AND '2025-08'
), stored AS (
    SELECT * FROM ingested_facts WHERE ingestion_month BETWEEN '2023-08' AND '2025-08'
), dates AS (
    SELECT tpep_pickup_datetime::DATE AS day FROM loaded UNION SELECT tpep_dropoff_datetime::DATE FROM loaded
), starting AS (
    SELECT pickup_date AS day, count(*) AS trips, sum(total_amount) AS takings, sum(airport_fee) AS fees
    FROM stored GROUP BY 1
), ending AS (
    SELECT dropoff_timestamp::DATE AS day, count(*) AS trips FROM stored GROUP BY 1
)
SELECT strftime(day, '%Y%m%d')::INTEGER AS date_id, dayname(day) AS day_name,
       coalesce(starting.trips, 0) AS pickups, coalesce(ending.trips, 0) AS dropoffs,
       coalesce(takings, 0)::DECIMAL(20, 2) AS revenue, coalesce(fees, 0)::DECIMAL(20, 2) AS airport_fees
FROM dates LEFT JOIN starting USING (day) LEFT JOIN ending USING (day)
WHERE day IS NOT NULL
