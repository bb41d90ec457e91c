WITH marked AS (
    SELECT *, pickup_second - lag(pickup_second) OVER (PARTITION BY pickup_location_id ORDER BY pickup_second) AS pause
    FROM facts WHERE pickup_location_id IS NOT NULL
), numbered AS (
    SELECT *, sum(if(pause > 900, 1, 0)) OVER (PARTITION BY pickup_location_id ORDER BY pickup_second) AS spell
    FROM marked
)
SELECT pickup_location_id, date_trunc('second', min(pickup_timestamp)) AS spell_start,
       date_trunc('second', max(pickup_timestamp)) AS spell_end, count(*) AS trips,
       sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM numbered GROUP BY pickup_location_id, spell HAVING count(*) > 1
