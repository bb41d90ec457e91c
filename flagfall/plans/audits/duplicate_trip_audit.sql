WITH trips AS (
    SELECT * EXCLUDE (ingestion_timestamp, source_file), count(*) AS copies,
           count(DISTINCT ingestion_timestamp) AS loads
    FROM bronze_trips GROUP BY ALL
)
SELECT ingestion_month, sum(copies)::BIGINT AS row_count, count(*) AS distinct_trips,
       sum(copies - loads)::BIGINT AS repeats_within_load, sum(loads - 1)::BIGINT AS repeats_across_loads,
       max(copies) AS max_copies
FROM trips GROUP BY ALL
