WITH months AS (
    SELECT ingestion_month, count(*) FILTER (step = 'append') AS appended_rows,
           count(*) FILTER (step = 'recovery') AS recovered_rows, count(*) FILTER (NOT stays) AS removed_rows,
           count(*) FILTER (stays) AS bronze_rows
    FROM upkept WHERE ingestion_month IS NOT NULL GROUP BY 1
), gated AS (
    SELECT ingestion_month, count(*) AS size, sum(total_amount) AS takings,
           ingestion_month IN (SELECT ingestion_month FROM upkept_breaches WHERE severity = 'error') AS is_held
    FROM upkept_facts GROUP BY 1
)
SELECT months.*, if(NOT is_held, size, 0) AS gold_rows, if(is_held, size, 0) AS held_rows,
       coalesce(takings, 0)::DECIMAL(20, 2) AS revenue
FROM months LEFT JOIN gated USING (ingestion_month)
