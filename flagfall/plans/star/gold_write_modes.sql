WITH months AS (
    SELECT ingestion_month, count(*) AS size, sum(total_amount) AS takings,
           (ingestion_month <= '2024-12')::INTEGER AS at_start, (ingestion_month >= '2024-07')::INTEGER AS in_load
    FROM facts WHERE regexp_full_match(ingestion_month, '2024-(0[1-9]|1[0-2])|2025-0[1-3]') GROUP BY 1
), stored AS (
    SELECT *, 'append' AS write_mode, at_start + in_load AS times FROM months
    UNION ALL SELECT *, 'overwrite', in_load FROM months
    UNION ALL SELECT *, 'replace_months', 1 FROM months
)
SELECT write_mode, ingestion_month, size * times AS fact_rows, size * times AS distinct_trip_ids,
       (takings * times)::DECIMAL(20, 2) AS revenue
FROM stored WHERE times > 0
