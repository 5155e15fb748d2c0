-- Users per operating system who open the app, see a paywall, check out and buy, in that order.
WITH profiles AS (
    SELECT * FROM stored_profiles
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY insert_id) = 1
),
opened AS (
    SELECT user_id, min(event_ts) AS opened_at FROM stored_events
    WHERE event_name IN ('first_open', 'first_event') AND user_id IS NOT NULL
    GROUP BY user_id
),
paywall AS (
    SELECT user_id, min(event_ts) AS paywall_at FROM stored_events JOIN opened USING (user_id)
    WHERE event_name = 'paywall_view' AND event_ts >= opened_at
    GROUP BY user_id
),
checkout AS (
    SELECT user_id, min(event_ts) AS checkout_at FROM stored_events JOIN paywall USING (user_id)
    WHERE event_name = 'begin_checkout' AND event_ts >= paywall_at
    GROUP BY user_id
),
purchased AS (
    SELECT user_id, min(event_ts) AS purchased_at FROM stored_events JOIN checkout USING (user_id)
    WHERE event_name IN ('subscription_started', 'non_subscription_purchase')
        AND event_ts >= checkout_at
    GROUP BY user_id
)
SELECT
    upper(os) AS os,
    count(*) AS n_opened,
    count(paywall_at) AS n_paywall,
    count(checkout_at) AS n_checkout,
    count(purchased_at) AS n_purchased,
    count(purchased_at) / count(*) AS conversion
FROM opened
LEFT JOIN paywall USING (user_id)
LEFT JOIN checkout USING (user_id)
LEFT JOIN purchased USING (user_id)
LEFT JOIN profiles USING (user_id)
GROUP BY 1
