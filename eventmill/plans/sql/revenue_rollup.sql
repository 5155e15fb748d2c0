-- Net proceeds and payers by month, country and operating system, with subtotals.
WITH profiles AS (
    SELECT * FROM stored_profiles
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY insert_id) = 1
),
payments AS (
    SELECT
        date_trunc('month', e.event_ts AT TIME ZONE 'UTC')::DATE AS month_start,
        p.country,
        upper(p.os) AS os,
        e.user_id,
        e.proceeds_usd AS amount
    FROM (SELECT DISTINCT * FROM stored_events WHERE proceeds_usd IS NOT NULL) e
    LEFT JOIN profiles p ON e.user_id = p.user_id
)
SELECT
    (3 - grouping(month_start) - grouping(country) - grouping(os))::INTEGER AS group_level,
    month_start,
    country,
    os,
    sum(amount) AS proceeds_usd,
    coalesce(sum(amount) FILTER (amount < 0), 0) AS refunds_usd,
    count(*) AS n_events,
    count(DISTINCT user_id) FILTER (amount > 0) AS n_payers
FROM payments
GROUP BY ROLLUP (month_start, country, os)
HAVING count(*) > 0
