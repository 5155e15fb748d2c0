-- The event table by day and source.
SELECT
    (event_ts AT TIME ZONE 'UTC')::DATE AS event_date,
    source,
    count(*) AS n_rows,
    count(DISTINCT user_id) AS n_users,
    count(event_parameters) AS n_with_parameters,
    coalesce(sum(proceeds_usd), 0) AS proceeds_usd
FROM stored_events
GROUP BY ALL
