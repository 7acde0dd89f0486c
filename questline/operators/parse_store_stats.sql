-- Store rows from status-200 store responses whose body is a JSON object, with defaults.
WITH ok AS (
    SELECT request_id, request_name, CAST(body AS JSON) AS j
    FROM store_responses
    WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT TRY_CAST(request_id AS BIGINT) AS app_id,
       coalesce(j->>'name', request_name) AS name,
       coalesce(j->>'owners', '0 .. 0') AS owners_estimate,
       coalesce(TRY_CAST(j->>'players_2weeks' AS BIGINT), 0) AS players_2weeks,
       coalesce(TRY_CAST(j->>'players_forever' AS BIGINT), 0) AS players_forever,
       coalesce(TRY_CAST(j->>'average_2weeks' AS BIGINT), 0) AS average_2weeks_mins,
       coalesce(TRY_CAST(j->>'median_2weeks' AS BIGINT), 0) AS median_2weeks_mins,
       coalesce(TRY_CAST(j->>'average_forever' AS BIGINT), 0) AS average_forever_mins,
       coalesce(TRY_CAST(j->>'median_forever' AS BIGINT), 0) AS median_forever_mins,
       coalesce(TRY_CAST(j->>'positive' AS BIGINT), 0) AS positive_reviews,
       coalesce(TRY_CAST(j->>'negative' AS BIGINT), 0) AS negative_reviews,
       coalesce(round_even(TRY_CAST(j->>'price' AS DOUBLE) / 100.0, 2), 0.0) AS price_usd
FROM ok
