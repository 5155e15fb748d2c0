-- Distinct app users in the 1, 7 and 28 days that end with each active day.
WITH activity AS (
    SELECT DISTINCT user_id, (event_ts AT TIME ZONE 'UTC')::DATE AS active_on
    FROM stored_events
    WHERE source = 'json' AND user_id IS NOT NULL
)
SELECT
    event_date,
    count(DISTINCT user_id) FILTER (active_on = event_date) AS users_1d,
    count(DISTINCT user_id) FILTER (active_on > event_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT active_on AS event_date FROM activity)
JOIN activity ON active_on BETWEEN event_date - 27 AND event_date
GROUP BY event_date
