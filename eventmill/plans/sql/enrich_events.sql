-- Every event with its user's profile columns.
WITH profiles AS (
    SELECT * FROM stored_profiles
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY insert_id) = 1
)
SELECT
    e.* REPLACE (
        p.city AS city,
        p.region AS region,
        p.country AS country,
        p.os AS os,
        p.app_version AS app_version,
        p.state AS state
    ),
    p.user_id IS NOT NULL AS has_profile
FROM stored_events e LEFT JOIN profiles p ON e.user_id = p.user_id
