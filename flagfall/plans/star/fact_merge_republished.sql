WITH merged AS (
    SELECT DISTINCT file_month AS ingestion_month FROM current_files
), sides AS (
    SELECT *, false AS is_new FROM facts
    UNION ALL SELECT *, true FROM republished_facts
    UNION ALL SELECT *, true FROM facts ANTI JOIN merged USING (ingestion_month)
), equal_facts AS (
    SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS had, count(*) FILTER (is_new) AS has
    FROM sides GROUP BY ALL
), trips AS (
    SELECT ingestion_month, sum(had) AS had, sum(has) AS has, sum(least(had, has)) AS same,
           sum(has * total_amount) AS takings
    FROM equal_facts
    GROUP BY ingestion_month, vendor_id, pickup_timestamp, dropoff_timestamp, pickup_location_id, dropoff_location_id
)
SELECT ingestion_month, sum(same)::BIGINT AS unchanged, sum(least(had, has) - same)::BIGINT AS updated,
       sum(greatest(has - had, 0))::BIGINT AS inserted, sum(greatest(had - has, 0))::BIGINT AS deleted,
       sum(has)::BIGINT AS fact_rows, sum(takings)::DECIMAL(20, 2) AS revenue
FROM trips GROUP BY ALL
