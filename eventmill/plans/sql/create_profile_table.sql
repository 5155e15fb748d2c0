-- Each user's first insert and the number of their later ones.
SELECT * EXCLUDE (insert_id), count(*) OVER (PARTITION BY user_id) - 1 AS n_rejected
FROM stored_profiles
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY insert_id) = 1
