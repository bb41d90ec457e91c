WITH changes AS (
    SELECT pickup_second AS moment, 1 AS change FROM facts
    UNION ALL SELECT dropoff_second, -1 FROM facts
    -- A peak can also begin at a midnight that a trip runs through.
    UNION ALL SELECT 86400 * unnest(generate_series(ceil(pickup_second / 86400)::BIGINT,
                                                    floor(dropoff_second / 86400)::BIGINT)), 0 FROM facts
), levels AS (
    SELECT make_timestamp(moment * 1000000) AS peak_at, (sum(sum(change)) OVER (ORDER BY moment))::BIGINT AS peak_trips
    FROM changes GROUP BY moment
)
SELECT peak_at::DATE AS trip_date, peak_trips, peak_at
FROM levels WHERE peak_trips > 0
QUALIFY row_number() OVER (PARTITION BY trip_date ORDER BY peak_trips DESC, peak_at) = 1
