-- The event table after the profiles that changed since the last run are copied onto it.
WITH profiles AS (
    SELECT * FROM stored_profiles
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY insert_id) = 1
),
changed AS (SELECT * FROM profiles WHERE updated_at > TIMESTAMPTZ '2024-06-24 00:00:00+00')
SELECT
    e.* REPLACE (
        if(p.user_id IS NULL, e.city, p.city) AS city,
        if(p.user_id IS NULL, e.region, p.region) AS region,
        if(p.user_id IS NULL, e.country, p.country) AS country,
        if(p.user_id IS NULL, e.os, p.os) AS os,
        if(p.user_id IS NULL, e.app_version, p.app_version) AS app_version,
        if(p.user_id IS NULL, e.state, p.state) AS state
    ),
    p.user_id IS NOT NULL AS refreshed
FROM stored_events e LEFT JOIN changed p ON e.user_id = p.user_id
