-- Every valid load request, once for each month that it asks for.
SELECT layer, received_at, write_mode,
       strftime((start_month || '-01')::DATE + to_months(unnest(range(month_count))::INTEGER), '%Y-%m') AS month
FROM resolved_requests WHERE status = 'ok'
