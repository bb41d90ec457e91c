WITH findings AS (
    SELECT *, unnest([if(file_column IS NULL, 'missing', NULL), if(trip_column IS NULL, 'extra', NULL),
                      if(file_column <> trip_column, 'recased', NULL), if(found.kind <> kept.kind, 'retyped', NULL)])
              AS finding
    FROM file_columns
)
SELECT source_table, file_name, coalesce(trip_column, file_column) AS column_name, finding,
       coalesce(found.filled, file_rows) AS affected_rows
FROM findings WHERE finding IS NOT NULL
