-- Every row that bronze holds at some point of the routine upkeep, with the step that brought it and whether it stays.
WITH appended AS (
    SELECT *, 'start' AS step FROM bronze_trips
    UNION ALL BY NAME SELECT *, 'append' AS step FROM republished WHERE ingestion_month BETWEEN '2024-10' AND '2025-08'
), marked AS (
    SELECT * EXCLUDE (ingestion_timestamp, source_file),
           ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY ingestion_month) AS stays
    FROM appended
), recovered AS (
    SELECT * EXCLUDE (source_table, file_name, file_month), strftime(tpep_pickup_datetime, '%Y-%m') AS ingestion_month
    FROM current_files
    WHERE ingestion_month <> file_month
        AND strftime(tpep_pickup_datetime, '%Y-%m') IN (SELECT ingestion_month FROM marked)
    EXCEPT SELECT * EXCLUDE (step, stays) FROM marked WHERE stays
)
SELECT * FROM marked UNION ALL BY NAME SELECT *, 'recovery' AS step, true AS stays FROM recovered
