WITH placed AS (
    SELECT year(pickup_date)::INTEGER AS year, quarter(pickup_date)::INTEGER AS quarter, borough, pickup_location_id,
           total_amount, sum(total_amount) OVER (PARTITION BY date_trunc('quarter', pickup_date)) AS in_city,
           sum(total_amount) OVER (PARTITION BY date_trunc('quarter', pickup_date), borough) AS in_borough
    FROM facts LEFT JOIN boroughs ON location_id = pickup_location_id
), levels AS (
    SELECT year, quarter, 'zone' AS level, borough, pickup_location_id, total_amount, in_borough AS parent FROM placed
    UNION ALL SELECT year, quarter, 'borough', borough, NULL, total_amount, in_city FROM placed
    UNION ALL SELECT year, quarter, 'total', NULL, NULL, total_amount, in_city FROM placed
)
SELECT year, quarter, level, borough, pickup_location_id, count(*) AS trips,
       sum(total_amount)::DECIMAL(20, 2) AS revenue, sum(total_amount)::DOUBLE / max(parent)::DOUBLE AS share_of_parent
FROM levels GROUP BY ALL
