-- The activity of users who have events but no profile.
SELECT
    user_id,
    count(*) FILTER (source = 'json') AS n_app_events,
    count(*) FILTER (source = 'csv') AS n_subscription_events,
    coalesce(sum(proceeds_usd), 0) AS proceeds_usd,
    min(event_ts) AS first_ts,
    max(event_ts) AS last_ts,
    count(*) FILTER (event_name IN ('first_open', 'first_event')) > 0 AS has_first_event
FROM (SELECT DISTINCT * FROM stored_events) ANTI JOIN stored_profiles USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
