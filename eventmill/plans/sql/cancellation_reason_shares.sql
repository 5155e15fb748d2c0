-- Each month's cancellations by reason.
SELECT
    date_trunc('month', event_ts AT TIME ZONE 'UTC')::DATE AS month_start,
    nullif(lower(trim(cancellation_reason, ' ')), '') AS reason,
    count(*) AS n_cancellations,
    count(DISTINCT user_id) AS n_users,
    count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share_of_month
FROM (SELECT DISTINCT * FROM stored_events WHERE event_name = 'subscription_cancelled')
GROUP BY month_start, reason
