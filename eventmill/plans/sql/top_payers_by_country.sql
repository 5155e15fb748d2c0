-- The ten users with the highest positive net proceeds in each country.
WITH profiles AS (
    SELECT * FROM stored_profiles
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY insert_id) = 1
),
payers AS (
    SELECT user_id, sum(proceeds_usd) AS net_usd
    FROM (SELECT DISTINCT * FROM stored_events WHERE user_id IS NOT NULL)
    GROUP BY user_id
    HAVING net_usd > 0
)
SELECT
    user_id,
    country,
    (row_number() OVER (PARTITION BY country ORDER BY net_usd DESC, user_id))::INTEGER AS rank_no,
    net_usd AS proceeds_usd,
    state
FROM payers LEFT JOIN profiles USING (user_id)
QUALIFY rank_no <= 10
