-- How the facts of bronze compare with those it would give after every month with a current file was reloaded.
WITH copies AS (
    SELECT * EXCLUDE (is_gold), count(*) FILTER (is_gold) AS held, count(*) FILTER (NOT is_gold) AS due
    FROM (SELECT *, true AS is_gold FROM facts UNION ALL SELECT *, false FROM reloaded_facts)
    GROUP BY ALL
)
SELECT ingestion_month, sum(held)::BIGINT AS gold_rows, sum(due)::BIGINT AS expected_rows,
       sum(held * total_amount)::DECIMAL(20, 2) AS gold_revenue,
       sum(due * total_amount)::DECIMAL(20, 2) AS expected_revenue,
       CASE WHEN gold_rows = 0 THEN 'missing' WHEN expected_rows = 0 THEN 'orphaned'
            WHEN bool_and(held = due) THEN 'ok' ELSE 'stale' END AS status
FROM copies GROUP BY ingestion_month
