SELECT *, false AS is_new FROM calendar
UNION ALL SELECT *, true FROM republished_calendar ANTI JOIN calendar USING (date_id)
