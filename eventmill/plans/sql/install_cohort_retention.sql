-- The share of each weekly install cohort that is active in each 7-day span since install.
WITH profiles AS (
    SELECT * FROM stored_profiles
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY insert_id) = 1
),
installs AS (
    SELECT
        user_id,
        install_date,
        date_trunc('week', make_timestamp(install_date))::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM profiles
    WHERE install_date BETWEEN 0 AND epoch_us(TIMESTAMP '9999-12-31 23:59:59.999999')
)
SELECT
    cohort_week,
    ((epoch_us(event_ts) - install_date) // 604800000000)::INTEGER AS week_no,
    cohort_size,
    count(DISTINCT user_id) AS n_active,
    count(DISTINCT user_id) / cohort_size AS retention
FROM installs JOIN stored_events USING (user_id)
WHERE source = 'json' AND epoch_us(event_ts) >= install_date
GROUP BY 1, 2, 3
