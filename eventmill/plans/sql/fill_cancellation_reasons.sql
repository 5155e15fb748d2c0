-- Each profile's latest cancellation reason.
WITH profiles AS (
    SELECT * FROM stored_profiles
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY insert_id) = 1
),
latest AS (
    SELECT user_id, event_ts, cancellation_reason AS reason
    FROM stored_events
    WHERE source = 'csv' AND cancellation_reason <> ''
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY event_ts DESC, cancellation_reason DESC
    ) = 1
)
SELECT
    user_id,
    coalesce(reason, p.cancellation_reason) AS cancellation_reason,
    event_ts AS reason_ts,
    coalesce(reason, p.cancellation_reason) IS DISTINCT FROM p.cancellation_reason AS changed
FROM profiles p LEFT JOIN latest USING (user_id)
