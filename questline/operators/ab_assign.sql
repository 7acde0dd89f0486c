-- Exact-size experiment arms by seeded MD5 rank of the player key.
WITH players AS (
    SELECT row_number() OVER (ORDER BY player_id) AS player_key
    FROM (SELECT DISTINCT player_id FROM player_events WHERE event_type = 'session_start' AND player_id IS NOT NULL)
),
ranked AS (
    SELECT player_key, row_number() OVER (ORDER BY md5('42:ab:' || player_key), player_key) AS r,
           count(*) OVER () AS n
    FROM players
)
SELECT CAST(player_key AS BIGINT) AS player_key,
       CASE WHEN r <= n // 2 THEN 'treatment' ELSE 'control' END AS "group"
FROM ranked
