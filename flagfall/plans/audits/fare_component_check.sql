WITH gaps AS (
    SELECT *, total_amount - list_sum([0.00, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                                       improvement_surcharge, congestion_surcharge, airport_fee]) AS gap
    FROM facts
)
SELECT pickup_month, vendor_id, count(*) AS trips, count(*) FILTER (gap > 0) AS over_trips,
       count(*) FILTER (gap < 0) AS under_trips, sum(gap)::DECIMAL(20, 2) AS net_gap,
       max(abs(gap))::DECIMAL(20, 2) AS max_abs_gap
FROM gaps GROUP BY ALL
