SELECT pickup_month, vendor_id, charge, count(*) FILTER (paid > 0) AS charged_trips,
       count(*) FILTER (paid IS NULL) AS unknown_trips, coalesce(sum(paid), 0)::DECIMAL(20, 2) AS amount
FROM facts UNPIVOT INCLUDE NULLS (
    paid FOR charge IN (extra, mta_tax, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee)
)
GROUP BY ALL
