WITH windowed AS (
    SELECT VendorID AS vendor_id, reasons,
           (tpep_pickup_datetime::DATE - unnest(range(7))::INTEGER)::TIMESTAMP AS window_start
    FROM judged WHERE tpep_pickup_datetime IS NOT NULL
), rates AS (
    SELECT vendor_id, window_start, count(*) AS row_count, count(*) FILTER (reasons <> '') AS rejected_rows,
           rejected_rows / row_count AS reject_rate
    FROM windowed GROUP BY vendor_id, window_start
)
SELECT *, EXISTS (
    SELECT 1 FROM quality_thresholds WHERE metric = 'reject_rate' AND severity = 'error' AND reject_rate > max_value
) AS alert
FROM rates
