WITH observed AS (
    SELECT pickup_month,
           unnest(['vendor_id', 'payment_type_id', 'pickup_location_id', 'passenger_count', 'trip_distance'])
           AS feature,
           unnest([vendor_id, payment_type_id, pickup_location_id, passenger_count,
                   if(trip_distance < 30, floor(trip_distance), 30)::INTEGER]) AS level
    FROM facts
), months AS (
    SELECT pickup_month AS this_month, count(*) AS size,
           lag(pickup_month) OVER (ORDER BY pickup_month) AS previous_month,
           lag(count(*)) OVER (ORDER BY pickup_month) AS previous_size
    FROM facts GROUP BY pickup_month
), shares AS (
    SELECT feature, this_month, previous_month,
           count(*) FILTER (pickup_month = this_month) / size AS share,
           count(*) FILTER (pickup_month = previous_month) / previous_size AS previous_share
    FROM months JOIN observed ON pickup_month IN (this_month, previous_month)
    WHERE previous_month IS NOT NULL
    GROUP BY feature, this_month, previous_month, size, previous_size, level
)
SELECT feature, this_month AS pickup_month, previous_month, sum(abs(share - previous_share)) / 2 AS drift,
       count(*) FILTER (previous_share = 0) AS new_values
FROM shares GROUP BY ALL
