-- Each feed's events on every day, against the median of the last four such weekdays with events.
WITH copies AS (
    SELECT *, count(*) AS n_copies FROM stored_events GROUP BY ALL
), days AS (
    SELECT source, (event_ts AT TIME ZONE 'UTC')::DATE AS event_date,
        sum(n_copies)::BIGINT AS n_events, sum(n_copies - 1)::BIGINT AS n_repeats
    FROM copies
    GROUP BY ALL
), spans AS (
    SELECT source, min(event_date) AS first_day, (SELECT max(event_date) FROM days) AS last_day
    FROM days
    GROUP BY source
), calendar AS (
    SELECT source, first_day + unnest(generate_series(0, last_day - first_day))::INT AS event_date
    FROM spans
), compared AS (
    SELECT source, event_date, coalesce(n_events, 0) AS n_events,
        coalesce(n_repeats, 0) AS n_repeats,
        (list(n_events) FILTER (n_events > 0) OVER weekdays)[-4:] AS earlier
    FROM calendar LEFT JOIN days USING (source, event_date)
    WINDOW weekdays AS (
        PARTITION BY source, dayofweek(event_date) ORDER BY event_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT source, event_date, n_events, n_repeats,
    CASE WHEN len(earlier) >= 2 THEN list_median(earlier) END AS usual_events,
    CASE
        WHEN n_repeats > n_events * 0.25 THEN 'repeated'
        WHEN usual_events IS NULL THEN 'no_history'
        WHEN n_events = 0 THEN 'missing'
        WHEN n_events * 1.5 < usual_events THEN 'low'
        WHEN n_events > usual_events * 1.5 THEN 'high'
        ELSE 'normal'
    END AS status
FROM compared
