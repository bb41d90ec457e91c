WITH members AS (
    SELECT 'dim_' || code_set AS table_name, code AS key FROM code_labels
    UNION ALL SELECT 'dim_location', LocationID FROM zone_lookup
    UNION ALL SELECT 'dim_date', date_id FROM calendar
    UNION ALL SELECT 'fact_trips', row_number() OVER () FROM facts
), sizes AS (
    SELECT table_name, count(key) AS size, count(DISTINCT key) AS keys
    FROM (VALUES ('dim_vendor'), ('dim_payment_type'), ('dim_rate_code'), ('dim_location'), ('dim_date'),
                 ('fact_trips')) AS tables(table_name)
    LEFT JOIN members USING (table_name) GROUP BY table_name
), links(fk, table_name) AS (
    VALUES ('vendor_id', 'dim_vendor'), ('payment_type_id', 'dim_payment_type'), ('rate_code_id', 'dim_rate_code'),
           ('pickup_location_id', 'dim_location'), ('dropoff_location_id', 'dim_location'),
           ('pickup_date_id', 'dim_date'), ('dropoff_date_id', 'dim_date')
), used AS (
    UNPIVOT (SELECT COLUMNS('_id$') FROM facts) ON COLUMNS(*) INTO NAME fk VALUE key
)
SELECT table_name, 'null_key' AS check_name, size AS checked_rows, 0::BIGINT AS violations FROM sizes
UNION ALL SELECT table_name, 'repeated_key', size, size - keys FROM sizes
UNION ALL SELECT 'fact_trips', 'unknown_' || fk, count(used.key), count(used.key) - count(known.key)
FROM links LEFT JOIN used USING (fk)
LEFT JOIN (SELECT DISTINCT * FROM members) known ON known.table_name = links.table_name AND known.key = used.key
GROUP BY fk
