WITH months AS (
    SELECT pickup_month, date_trunc('month', pickup_date) AS first_day, count(*) AS trips, sum(total_amount) AS takings
    FROM facts GROUP BY ALL
)
SELECT this.pickup_month, this.trips, this.takings::DECIMAL(20, 2) AS revenue,
       this.takings::DOUBLE / this.trips AS avg_total,
       (sum(this.takings) OVER (PARTITION BY year(this.first_day) ORDER BY this.first_day))::DECIMAL(20, 2)
       AS ytd_revenue,
       this.takings::DOUBLE / month_ago.takings::DOUBLE - 1 AS mom_growth,
       this.takings::DOUBLE / year_ago.takings::DOUBLE - 1 AS yoy_growth
FROM months this
LEFT JOIN months month_ago ON month_ago.first_day = this.first_day - INTERVAL 1 MONTH
LEFT JOIN months year_ago ON year_ago.first_day = this.first_day - INTERVAL 12 MONTH
