WITH replaced AS (
    SELECT DISTINCT file_name, file_month AS ingestion_month
    FROM current_files WHERE file_month BETWEEN '2025-02' AND '2025-08'
), stored AS (
    SELECT ingestion_month, NULL::DOUBLE AS fee FROM bronze_trips ANTI JOIN replaced USING (ingestion_month)
    UNION ALL SELECT ingestion_month, zone_entry_fee FROM raw_trips JOIN replaced USING (file_name)
    WHERE strftime(tpep_pickup_datetime, '%Y-%m') = ingestion_month
)
SELECT ingestion_month, count(*) AS row_count, count(fee) AS fee_rows,
       sum(try_cast(fee::VARCHAR AS DECIMAL(10, 2)))::DECIMAL(20, 2) AS fee_amount
FROM stored GROUP BY ALL
