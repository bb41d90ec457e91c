WITH loaded AS (
    SELECT try_cast(ingestion_month || '-01' AS DATE) AS first_day, count(DISTINCT ingestion_timestamp) AS loads,
           min(ingestion_timestamp) AS first_loaded_at
    FROM bronze_trips WHERE regexp_full_match(ingestion_month, '[0-9]{4}-(0[1-9]|1[0-2])') GROUP BY 1
), months AS (
    SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH))::DATE AS first_day FROM loaded
)
SELECT strftime(first_day, '%Y-%m') AS ingestion_month, (first_day + INTERVAL 3 MONTH)::DATE AS due_on,
       coalesce(loaded.loads, 0) AS loads, first_loaded_at, (first_loaded_at::DATE - due_on)::INTEGER AS days_late,
       CASE WHEN days_late IS NULL THEN 'missing' WHEN days_late > 0 THEN 'late' ELSE 'on_time' END AS status
FROM months LEFT JOIN loaded USING (first_day)
