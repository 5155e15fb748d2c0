-- What came first in the 30 days from each failed charge: a payment, an expiry or neither.
WITH issues AS (
    SELECT DISTINCT user_id, event_ts
    FROM stored_events
    WHERE event_name = 'billing_issue_detected' AND user_id IS NOT NULL
), outcomes AS (
    SELECT event_ts, (
        SELECT later.event_name <> 'subscription_expired' AS has_paid
        FROM stored_events AS later
        WHERE later.user_id = issues.user_id
            AND later.event_name
                IN ('subscription_started', 'subscription_renewed', 'subscription_expired')
            AND later.event_ts BETWEEN issues.event_ts AND issues.event_ts + INTERVAL 720 HOURS
        ORDER BY later.event_ts, has_paid DESC
        LIMIT 1
    ) AS has_paid
    FROM issues
)
SELECT date_trunc('month', event_ts AT TIME ZONE 'UTC')::DATE AS month_start,
    count(*) AS n_issues,
    count(*) FILTER (has_paid) AS n_recovered,
    count(*) FILTER (NOT has_paid) AS n_expired,
    count(*) FILTER (has_paid IS NULL) AS n_open,
    count(*) FILTER (has_paid) / count(*) AS recovery_rate
FROM outcomes
GROUP BY 1
