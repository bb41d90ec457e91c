SELECT ingestion_month, count(*) AS bronze_rows, count(*) FILTER (reasons = '') AS fact_rows,
       sum(if(reasons = '', total_amount::VARCHAR::DECIMAL(10, 2), 0))::DECIMAL(20, 2) AS revenue,
       if(ingestion_month <= '2025-05', 1, 2) AS bronze_attempt, if(ingestion_month <= '2025-03', 1, 2) AS gold_attempt
FROM judged_republished
WHERE ingestion_month BETWEEN '2025-02' AND '2025-08'
GROUP BY ingestion_month
