WITH loaded AS (
    SELECT * FROM judged WHERE regexp_full_match(ingestion_month, '2024-(0[1-9]|1[0-2])|2025-0[1-3]')
), dates AS (
    SELECT tpep_pickup_datetime::DATE AS day FROM loaded UNION SELECT tpep_dropoff_datetime::DATE FROM loaded
)
SELECT 'dim_' || code_set AS table_name, count(*) AS row_count, count(DISTINCT code) AS distinct_keys,
       0::BIGINT AS null_keys, NULL::DECIMAL(20, 2) AS revenue
FROM code_labels GROUP BY 1
UNION ALL SELECT 'dim_location', count(*), count(DISTINCT LocationID), 0, NULL FROM zone_lookup
UNION ALL SELECT 'dim_date', count(day), count(day), 0, NULL FROM dates
UNION ALL SELECT 'fact_trips', count(*), count(*), 0,
                 coalesce(sum(total_amount::VARCHAR::DECIMAL(10, 2)), 0)::DECIMAL(20, 2)
FROM loaded WHERE reasons = ''
