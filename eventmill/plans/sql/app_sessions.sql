-- Each user's runs of app events that are at most 30 minutes apart.
WITH paused AS (
    SELECT
        *,
        epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (PARTITION BY user_id ORDER BY event_ts)
            AS pause
    FROM (SELECT DISTINCT * FROM stored_events WHERE source = 'json' AND user_id IS NOT NULL)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_id ORDER BY event_ts)
            AS session_no
    FROM paused
)
SELECT
    user_id,
    min(event_ts) AS session_start,
    max(event_ts) AS session_end,
    count(*) AS n_events,
    count(*) FILTER (event_name = 'paywall_view') > 0 AS saw_paywall
FROM numbered
GROUP BY user_id, session_no
