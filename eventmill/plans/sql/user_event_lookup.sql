-- The history of the shared demo account.
SELECT
    user_id, event_ts, source, event_name, event_datetime, event_parameters, proceeds_usd,
    profile_total_revenue_usd, cancellation_reason
FROM stored_events
WHERE user_id = 'u-000000000000'
