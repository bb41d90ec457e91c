WITH releases(release, reloaded) AS (VALUES (1, NULL), (2, '2025-0[5-7]'), (3, '2025-0[2-7]')), seen AS (
    SELECT release, facts.*
    FROM facts JOIN releases ON regexp_full_match(ingestion_month, reloaded) IS NOT TRUE
    UNION ALL BY NAME SELECT release, republished_facts.*
    FROM republished_facts JOIN releases ON regexp_full_match(ingestion_month, reloaded)
), listed AS (SELECT LocationID FROM zone_lookup)
SELECT release, ingestion_month, count(*) AS fact_rows, sum(total_amount)::DECIMAL(20, 2) AS revenue,
       0::BIGINT AS facts_without_dates,
       count(*) FILTER (vendor_id NOT IN (1, 2, 6, 7) OR payment_type_id NOT BETWEEN 0 AND 6
                        OR rate_code_id NOT IN (1, 2, 3, 4, 5, 6, 99)
                        OR pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (FROM listed)
                        OR dropoff_location_id IS NOT NULL AND dropoff_location_id NOT IN (FROM listed))
           AS facts_without_members
FROM seen GROUP BY release, ingestion_month
