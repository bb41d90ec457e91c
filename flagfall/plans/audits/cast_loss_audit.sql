SELECT source_table, file_name, trip_column AS column_name, coalesce(found.filled, 0) AS raw_values,
       raw_values - kept.filled AS lost_values
FROM file_columns WHERE trip_column IS NOT NULL
