-- The flat game catalog, rows unchanged.
SELECT * FROM game_metadata
