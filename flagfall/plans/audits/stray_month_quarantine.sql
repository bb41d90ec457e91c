WITH dated AS (
    SELECT file_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
           date_diff('month', (file_month || '-01')::TIMESTAMP, tpep_pickup_datetime)::INTEGER AS month_offset
    FROM published
)
SELECT *, CASE WHEN month_offset < 0 THEN 'earlier' WHEN month_offset > 0 THEN 'later' ELSE 'no_pickup' END AS reason,
       count(*) AS row_count
FROM dated WHERE month_offset IS DISTINCT FROM 0
GROUP BY ALL
