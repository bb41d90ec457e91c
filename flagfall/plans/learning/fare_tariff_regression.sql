-- Each slope comes from a simple regression on what the other regressor leaves unexplained.
WITH rides AS (
    SELECT pickup_month, trip_distance::DOUBLE AS miles, trip_duration_minutes::DOUBLE AS minutes,
           fare_amount::DOUBLE AS fare
    FROM facts
    WHERE rate_code_id = 1 AND fare_amount > 0 AND fare_amount <= 500 AND trip_distance <= 100
      AND trip_duration_minutes BETWEEN 1 AND 180
), residuals AS (
    SELECT *, miles - minutes * regr_slope(miles, minutes) OVER (PARTITION BY pickup_month) AS own_miles,
           minutes - miles * regr_slope(minutes, miles) OVER (PARTITION BY pickup_month) AS own_minutes
    FROM rides
), sloped AS (
    SELECT *, regr_slope(fare, own_miles) OVER (PARTITION BY pickup_month) AS mile_price,
           regr_slope(fare, own_minutes) OVER (PARTITION BY pickup_month) AS minute_price,
           fare - mile_price * miles - minute_price * minutes AS rest
    FROM residuals WHERE isfinite(own_miles + own_minutes)
)
SELECT pickup_month, count(*) AS trips, avg(rest) AS base_fare, max(mile_price) AS per_mile,
       max(minute_price) AS per_minute, stddev_pop(rest) AS rmse
FROM sloped WHERE isfinite(rest)
GROUP BY pickup_month HAVING count(*) >= 30 AND corr(miles, minutes) ^ 2 < 1 - 1e-12
