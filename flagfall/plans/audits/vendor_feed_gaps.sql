WITH pickups AS (
    SELECT DISTINCT VendorID AS vendor_id, date_trunc('second', tpep_pickup_datetime) AS gap_end
    FROM bronze_trips WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
), spans AS (
    SELECT vendor_id, lag(gap_end) OVER (PARTITION BY vendor_id ORDER BY gap_end) AS gap_start, gap_end FROM pickups
)
SELECT *, date_diff('second', gap_start, gap_end) AS gap_seconds FROM spans WHERE gap_seconds > 21600
