WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag,
                              ingestion_timestamp, source_file, ingestion_month))::DOUBLE
    FROM bronze_trips
), cells AS (
    SELECT *, if(isfinite(cell), cell, NULL) AS finite
    FROM numbers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), names AS (
    SELECT column_name FROM (SELECT count(COLUMNS(*)) FROM numbers) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(cells.column_name) - count(cell) AS null_rows, count(cell) - count(finite) AS nonfinite_rows,
       count(finite) AS finite_rows, count(*) FILTER (finite = 0) AS zero_rows,
       count(*) FILTER (finite < 0) AS negative_rows, count(DISTINCT finite) AS distinct_values,
       min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value,
       stddev_samp(finite) AS stddev_value
FROM names LEFT JOIN cells USING (column_name) GROUP BY ALL
