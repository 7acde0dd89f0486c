-- Rows breaking each schema rule of the event log.
SELECT rule, CAST(bad_rows AS BIGINT) AS bad_rows FROM (
    SELECT
        count(*) FILTER (WHERE player_id IS NULL) AS null_player_id,
        count(*) FILTER (WHERE timestamp IS NULL) AS null_timestamp,
        count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN
                         ('session_start', 'purchase', 'achievement', 'quit_game', 'session_end')) AS unknown_event_type,
        count(*) FILTER (WHERE event_type = 'session_start'
                         AND (session_duration_mins IS NULL OR session_duration_mins < 0)) AS session_without_duration,
        count(*) FILTER (WHERE event_type = 'purchase' AND amount_usd IS NULL) AS purchase_without_amount,
        count(*) FILTER (WHERE is_churned IS NULL OR is_churned <> coalesce(event_type = 'quit_game', false)) AS churn_flag_mismatch
    FROM player_events
) UNPIVOT (bad_rows FOR rule IN (null_player_id, null_timestamp, unknown_event_type, session_without_duration,
                                 purchase_without_amount, churn_flag_mismatch))
