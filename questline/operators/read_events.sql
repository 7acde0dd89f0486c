-- The raw event log, rows unchanged.
SELECT player_id, event_type, game, platform, region, player_type, timestamp, session_duration_mins, amount_usd,
       is_churned, received_at
FROM player_events
