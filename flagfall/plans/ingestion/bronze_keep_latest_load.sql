SELECT ingestion_month, count(*) AS loads, max(ingestion_timestamp) AS kept_load, sum(size)::BIGINT AS rows_before,
       arg_max(size, ingestion_timestamp) AS rows_after
FROM (SELECT ingestion_month, ingestion_timestamp, count(*) AS size FROM bronze_trips GROUP BY ALL)
GROUP BY ALL
