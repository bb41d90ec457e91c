SELECT ingestion_month, pickup_date, pickup_location_id, count(*) AS trips,
       sum(total_amount)::DECIMAL(20, 2) AS revenue, coalesce(sum(tip_amount), 0)::DECIMAL(20, 2) AS tips
FROM reloaded_facts GROUP BY ALL
