-- Subscribers at the start and end of each month, and who came, returned and left in between.
WITH lifecycle AS (
    SELECT
        user_id,
        event_ts,
        date_trunc('month', event_ts AT TIME ZONE 'UTC')::DATE AS event_month,
        event_name <> 'subscription_expired' AS subscribes
    FROM stored_events
    WHERE user_id IS NOT NULL
        AND event_name IN ('subscription_started', 'subscription_renewed', 'subscription_expired')
),
standing AS (
    SELECT
        month_start,
        last(subscribes ORDER BY event_ts, subscribes) FILTER (event_month < month_start)
            AS at_opening,
        last(subscribes ORDER BY event_ts, subscribes) AS at_closing
    FROM (SELECT DISTINCT event_month AS month_start FROM lifecycle)
    JOIN lifecycle ON event_month <= month_start
    GROUP BY month_start, user_id
)
SELECT
    month_start,
    count(*) FILTER (at_opening) AS n_opening,
    count(*) FILTER (at_closing AND at_opening IS NULL) AS n_new,
    count(*) FILTER (at_closing AND NOT at_opening) AS n_returned,
    count(*) FILTER (at_opening AND NOT at_closing) AS n_lost,
    count(*) FILTER (at_closing) AS n_closing,
    n_lost / nullif(n_opening, 0) AS churn_rate
FROM standing
GROUP BY month_start
