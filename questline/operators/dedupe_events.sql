-- One row per event (all columns but received_at equal, NULL equal to NULL), earliest arrival.
SELECT player_id, event_type, game, platform, region, player_type, timestamp, session_duration_mins,
       amount_usd, is_churned, min(received_at) AS received_at
FROM player_events
GROUP BY ALL
