-- The published rows that came in today's layout.
SELECT * FROM published WHERE source_table = 'raw_trips'
