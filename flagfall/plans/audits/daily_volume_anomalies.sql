WITH days AS (
    SELECT unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE AS pickup_date FROM facts
), counted AS (
    SELECT pickup_date, count(total_amount) AS trips FROM days LEFT JOIN facts USING (pickup_date) GROUP BY 1
), based AS (
    SELECT *, (
        SELECT if(count(*) = 4, median(past.trips::DOUBLE), NULL) FROM counted past
        WHERE today.pickup_date - past.pickup_date IN (7, 14, 21, 28)
    ) AS baseline
    FROM counted today
)
SELECT *, CASE WHEN baseline IS NULL OR baseline = 0 THEN 'no_baseline' WHEN trips < baseline / 2 THEN 'low'
               WHEN trips > 1.5 * baseline THEN 'high' ELSE 'normal' END AS status
FROM based
