-- Proceeds per user of each monthly install cohort at each horizon that has passed for them.
WITH profiles AS (
    SELECT * FROM stored_profiles
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY insert_id) = 1
),
deadlines AS (
    SELECT user_id, install_date, unnest([7, 30, 90]) AS horizon_days FROM profiles
),
mature AS (
    SELECT *, install_date::HUGEINT + horizon_days * 86400000000 AS deadline
    FROM deadlines
    WHERE install_date >= 0 AND deadline <= epoch_us(TIMESTAMP '2024-07-01')
)
SELECT
    date_trunc('month', make_timestamp(install_date))::DATE AS cohort_month,
    horizon_days,
    count(DISTINCT m.user_id) AS n_users,
    count(DISTINCT m.user_id) FILTER (e.proceeds_usd > 0) AS n_payers,
    coalesce(sum(e.proceeds_usd), 0) AS proceeds_usd,
    coalesce(sum(e.proceeds_usd), 0)::DOUBLE / count(DISTINCT m.user_id) AS value_per_user
FROM mature m
LEFT JOIN (SELECT DISTINCT * FROM stored_events) e
    ON e.user_id = m.user_id AND epoch_us(e.event_ts) < m.deadline
GROUP BY 1, 2
