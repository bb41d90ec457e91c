-- The limits that bronze months break.
WITH metrics AS (
    SELECT ingestion_month, 'reject_rate' AS metric, count_if(reasons <> '') / count(*) AS metric_value
    FROM $source GROUP BY 1
    UNION ALL SELECT ingestion_month, 'null_passenger_rate', count_if(passenger_count IS NULL) / count(*)
    FROM $source GROUP BY 1
    UNION ALL SELECT ingestion_month, 'negative_total_rate', count(*) FILTER (total_amount < 0) / count(*)
    FROM $source GROUP BY 1
    UNION ALL SELECT ingestion_month, 'avg_total_amount', avg(try_cast(total_amount::VARCHAR AS DECIMAL(10, 2)))
    FROM $source WHERE reasons = '' GROUP BY 1
)
SELECT ingestion_month, rule_id, metric, severity, metric_value, if(metric_value < min_value, 'low', 'high') AS side
FROM metrics JOIN quality_thresholds USING (metric)
WHERE ingestion_month IS NOT NULL AND (metric_value < min_value OR metric_value > max_value)
