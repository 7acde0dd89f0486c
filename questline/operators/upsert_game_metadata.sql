-- The game catalog with the newest successful response per game_id merged in.
WITH ok AS (
    SELECT CAST(body AS JSON) AS j, body, fetched_at
    FROM metadata_responses
    WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
parsed AS (
    SELECT TRY_CAST(j->>'id' AS BIGINT) AS game_id, j->>'slug' AS slug, j->>'name' AS name, j->>'released' AS released,
           TRY_CAST(j->>'rating' AS DOUBLE) AS rating, TRY_CAST(j->>'ratings_count' AS BIGINT) AS ratings_count,
           TRY_CAST(j->>'metacritic' AS BIGINT) AS metacritic, TRY_CAST(j->>'playtime' AS BIGINT) AS playtime_avg_hrs,
           coalesce(array_to_string(json_extract_string(j, '$.genres[*].name'), ', '), '') AS genres,
           coalesce(array_to_string(json_extract_string(j, '$.platforms[*].platform.name'), ', '), '') AS platforms,
           j->'esrb_rating'->>'name' AS esrb_rating, body, fetched_at
    FROM ok
),
newest AS (
    SELECT * EXCLUDE (rn, body, fetched_at) FROM (
        SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, body DESC) AS rn
        FROM parsed WHERE game_id IS NOT NULL)
    WHERE rn = 1
)
SELECT * FROM game_metadata m
WHERE m.game_id IS NULL OR m.game_id NOT IN (SELECT game_id FROM newest)
UNION ALL
SELECT * FROM newest
