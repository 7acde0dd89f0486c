-- Row and column count of each input table.
SELECT 'player_events' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 11 AS column_count FROM player_events
UNION ALL SELECT 'game_metadata', CAST(count(*) AS BIGINT), 11 FROM game_metadata
UNION ALL SELECT 'store_stats', CAST(count(*) AS BIGINT), 12 FROM store_stats
UNION ALL SELECT 'metadata_responses', CAST(count(*) AS BIGINT), 5 FROM metadata_responses
UNION ALL SELECT 'store_responses', CAST(count(*) AS BIGINT), 5 FROM store_responses
