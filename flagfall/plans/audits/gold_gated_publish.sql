WITH months AS (
    SELECT ingestion_month, count(*) FILTER (reasons = '') AS size
    FROM judged WHERE ingestion_month IS NOT NULL GROUP BY 1
)
SELECT ingestion_month, count(*) FILTER (severity = 'error') AS errors, count(rule_id) - errors AS warnings,
       errors = 0 AS published, if(errors = 0, size, 0) AS gold_rows, if(errors = 0, 0, size) AS held_rows
FROM months LEFT JOIN breaches USING (ingestion_month)
GROUP BY ingestion_month, size
