-- One version for each run of a user's events with the same type.
WITH numbered AS (
    SELECT user_id, event_type, ts, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id,
        event_type NULLS FIRST) AS place
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), runs AS (
    SELECT user_id, event_type, count(*) AS event_count, min(ts) AS starts_at, min(place) AS place
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY user_id, event_type ORDER BY place) AS run FROM numbered
    )
    GROUP BY user_id, event_type, run
), linked AS (
    SELECT *, row_number() OVER versions AS version_no, lead(starts_at) OVER versions AS next_start
    FROM runs
    WINDOW versions AS (PARTITION BY user_id ORDER BY place)
)
SELECT user_id, version_no, event_type, event_count, starts_at AS __effective_from_date,
    strftime(
        CASE
            WHEN next_start IS NULL THEN TIMESTAMP '9999-12-01'
            ELSE greatest(starts_at, next_start - INTERVAL 1 MINUTE)
        END,
        '%Y-%m-%d %H:%M:%S.%f'
    ) AS __effective_to_date,
    (next_start IS NULL)::INTEGER AS __is_active
FROM linked
