-- Every well-named file with each trip column and each column of its own, matched ignoring case.
WITH counted AS (
    SELECT 'raw_trips' AS source_table, * FROM (
        SELECT file_name, count(*) AS file_rows, {'kind': any_value(typeof(COLUMNS(* EXCLUDE (file_name)))),
                                                  'filled': count(COLUMNS(* EXCLUDE (file_name)))}
        FROM raw_trips GROUP BY file_name
    ) UNPIVOT (found FOR file_column IN (COLUMNS(* EXCLUDE (file_name, file_rows))))
    UNION ALL SELECT 'raw_trips_legacy', * FROM (
        SELECT file_name, count(*) AS file_rows, {'kind': any_value(typeof(COLUMNS(* EXCLUDE (file_name)))),
                                                  'filled': count(COLUMNS(* EXCLUDE (file_name)))}
        FROM raw_trips_legacy GROUP BY file_name
    ) UNPIVOT (found FOR file_column IN (COLUMNS(* EXCLUDE (file_name, file_rows))))
    UNION ALL SELECT 'raw_trips_text', * FROM (
        SELECT file_name, count(*) AS file_rows, {'kind': any_value(typeof(COLUMNS(* EXCLUDE (file_name)))),
                                                  'filled': count(COLUMNS(* EXCLUDE (file_name)))}
        FROM raw_trips_text GROUP BY file_name
    ) UNPIVOT (found FOR file_column IN (COLUMNS(* EXCLUDE (file_name, file_rows))))
), converted AS (
    SELECT * FROM (
        SELECT source_table, file_name, count(*) AS file_rows,
               {'kind': any_value(typeof(COLUMNS(* EXCLUDE (source_table, file_name, file_month)))),
                'filled': count(COLUMNS(* EXCLUDE (source_table, file_name, file_month)))}
        FROM published GROUP BY source_table, file_name
    ) UNPIVOT (kept FOR trip_column IN (COLUMNS(* EXCLUDE (source_table, file_name, file_rows))))
)
SELECT source_table, file_name, file_rows, file_column, found, trip_column, kept
FROM (SELECT *, lower(file_column) AS name FROM counted SEMI JOIN converted USING (source_table, file_name))
FULL JOIN (SELECT *, lower(trip_column) AS name FROM converted) USING (source_table, file_name, file_rows, name)
