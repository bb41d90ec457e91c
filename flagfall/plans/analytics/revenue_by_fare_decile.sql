WITH placed AS (
    SELECT total_amount,
           (1 + 10 * (row_number() OVER (ORDER BY total_amount) - 1) // count(*) OVER ())::INTEGER AS decile
    FROM facts
), deciles AS (
    SELECT decile, count(*) AS trips, min(total_amount) AS min_total, max(total_amount) AS max_total,
           sum(total_amount)::DECIMAL(20, 2) AS revenue
    FROM placed GROUP BY ALL
)
SELECT *, (sum(revenue) OVER (ORDER BY decile))::DOUBLE / (sum(revenue) OVER ())::DOUBLE AS cumulative_share
FROM deciles
