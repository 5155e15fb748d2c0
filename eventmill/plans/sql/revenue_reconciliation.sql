-- Each user's reported running totals against the proceeds summed up to the same instant.
WITH billing AS (
    SELECT *, sum(coalesce(proceeds_usd, 0)) OVER (PARTITION BY user_id ORDER BY event_ts) AS summed
    FROM (SELECT DISTINCT * FROM stored_events WHERE source = 'csv' AND user_id IS NOT NULL)
),
instants AS (
    SELECT
        user_id,
        event_ts,
        sum(proceeds_usd) AS proceeds,
        bool_or(profile_total_revenue_usd = summed) AS passed
    FROM billing
    GROUP BY ALL
)
SELECT
    user_id,
    coalesce(sum(proceeds), 0) AS proceeds_usd,
    count(passed) AS n_checks,
    count(*) FILTER (NOT passed) AS n_failed,
    min(event_ts) FILTER (NOT passed) AS first_failed_ts
FROM instants
GROUP BY user_id
