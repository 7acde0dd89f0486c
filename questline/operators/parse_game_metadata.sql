-- Catalog rows from status-200 metadata responses whose body is a JSON object.
WITH ok AS (
    SELECT CAST(body AS JSON) AS j
    FROM metadata_responses
    WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT TRY_CAST(j->>'id' AS BIGINT) AS game_id,
       j->>'slug' AS slug,
       j->>'name' AS name,
       j->>'released' AS released,
       TRY_CAST(j->>'rating' AS DOUBLE) AS rating,
       TRY_CAST(j->>'ratings_count' AS BIGINT) AS ratings_count,
       TRY_CAST(j->>'metacritic' AS BIGINT) AS metacritic,
       TRY_CAST(j->>'playtime' AS BIGINT) AS playtime_avg_hrs,
       coalesce(array_to_string(json_extract_string(j, '$.genres[*].name'), ', '), '') AS genres,
       coalesce(array_to_string(json_extract_string(j, '$.platforms[*].platform.name'), ', '), '') AS platforms,
       j->'esrb_rating'->>'name' AS esrb_rating
FROM ok
