-- Each distinct event and its number of copies.
SELECT *, count(*) AS n_copies FROM stored_events GROUP BY ALL
