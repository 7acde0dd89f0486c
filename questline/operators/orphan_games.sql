-- Session titles with no exact catalog match, and whether a folded name would match.
WITH names AS (SELECT DISTINCT name FROM game_metadata WHERE name IS NOT NULL),
folded AS (SELECT DISTINCT nfc_normalize(trim(lower(nfc_normalize(name)), E' \t\n\r\f\v')) AS f FROM names),
orphans AS (
    SELECT e.game, CAST(count(*) AS BIGINT) AS sessions, CAST(count(DISTINCT e.player_id) AS BIGINT) AS players
    FROM player_events e
    WHERE e.event_type = 'session_start' AND NOT EXISTS (SELECT 1 FROM names n WHERE n.name = e.game)
    GROUP BY e.game
)
SELECT o.game, o.sessions, o.players,
       coalesce(o.game IS NOT NULL AND nfc_normalize(trim(lower(nfc_normalize(o.game)), E' \t\n\r\f\v')) IN (SELECT f FROM folded), false) AS near_match
FROM orphans o
