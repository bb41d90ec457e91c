-- Load requests after defaults and checks. A value that isn't text comes out as its JSON, which passes no check.
WITH bodies AS (
    SELECT *, CASE WHEN json_valid(body) THEN body ELSE '{}' END AS fields,
           strftime(date_trunc('month', received_at) - INTERVAL 3 MONTH, '%Y-%m') AS default_month
    FROM run_requests
), asked AS (
    SELECT *, coalesce(json_extract_string(fields, '/start_date'), default_month) AS first_month,
           coalesce(json_extract_string(fields, '/end_date'), default_month) AS last_month,
           coalesce(json_extract_string(fields, '/write_mode'), 'overwrite') AS asked_mode
    FROM bodies
), checked AS (
    SELECT *, CASE WHEN NOT regexp_full_match(first_month, '[0-9]{4}-(0[1-9]|1[0-2])') THEN 'bad_month'
                   WHEN NOT regexp_full_match(last_month, '[0-9]{4}-(0[1-9]|1[0-2])') THEN 'bad_month'
                   WHEN first_month > last_month THEN 'reversed'
                   WHEN asked_mode NOT IN ('overwrite', 'append') THEN 'bad_mode'
                   ELSE 'ok' END AS status
    FROM asked
)
SELECT request_id, layer, received_at, status,
       if(status = 'ok', first_month, NULL) AS start_month, if(status = 'ok', last_month, NULL) AS end_month,
       if(status = 'ok', asked_mode, NULL) AS write_mode,
       (date_diff('month', (start_month || '-01')::DATE, (end_month || '-01')::DATE) + 1)::INTEGER AS month_count
FROM checked
