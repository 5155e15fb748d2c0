-- Profiles whose status or revenue differs from what their latest billing events imply.
WITH profiles AS (
    SELECT * FROM stored_profiles
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY insert_id) = 1
),
effects (event_name, status, precedence, sets_revenue) AS (
    VALUES
        ('subscription_started', 'Product', 1, true),
        ('non_subscription_purchase', 'Product', 1, true),
        ('subscription_expired', 'Expired', 2, false),
        ('subscription_cancelled', 'Cancelled', 3, false),
        ('subscription_renewed', NULL, NULL, true)
),
billing AS (SELECT * FROM stored_events JOIN effects USING (event_name) WHERE source = 'csv'),
statuses AS (
    SELECT user_id, status FROM billing WHERE status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, precedence) = 1
),
revenues AS (
    SELECT user_id, profile_total_revenue_usd AS revenue FROM billing WHERE sets_revenue
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY event_ts DESC, profile_total_revenue_usd DESC NULLS LAST
    ) = 1
)
SELECT
    user_id,
    if(state NOT IN ('Expired', 'Cancelled'), 'Product', state) AS stored_status,
    status AS expected_status,
    profile_total_revenue_usd AS stored_revenue,
    revenue AS expected_revenue
FROM profiles LEFT JOIN statuses USING (user_id) LEFT JOIN revenues USING (user_id)
WHERE stored_status IS DISTINCT FROM status OR profile_total_revenue_usd IS DISTINCT FROM revenue
