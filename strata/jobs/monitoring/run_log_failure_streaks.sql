-- Each sink's runs of consecutive failures.
WITH entries AS (
    SELECT *, row_number() OVER (
        PARTITION BY sink_schema, sink_table
        ORDER BY log_date, process_type NULLS FIRST, source_schema NULLS FIRST, source_table NULLS FIRST,
            row_count NULLS FIRST, new NULLS FIRST, updated NULLS FIRST, inactive NULLS FIRST,
            status NULLS FIRST, status_message NULLS FIRST
    ) AS place
    FROM (SELECT DISTINCT * FROM staging_log)
), streaks AS (
    SELECT sink_schema, sink_table, count(*) AS failures, min(log_date) AS first_failed_at,
        max(log_date) AS last_failed_at, max(place) AS last_place, first(status_message ORDER BY place) AS message
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY sink_schema, sink_table ORDER BY place) AS run
        FROM entries
        WHERE status = 'Fail'
    )
    GROUP BY sink_schema, sink_table, run
)
SELECT s.sink_schema, s.sink_table,
    row_number() OVER (PARTITION BY s.sink_schema, s.sink_table ORDER BY last_place) AS streak_no,
    failures, first_failed_at, last_failed_at, e.log_date AS recovered_at,
    CASE
        WHEN regexp_matches(message, '^[A-Za-z0-9]+:') THEN split_part(message, ':', 1)
        ELSE 'other'
    END AS error_type
FROM streaks s
LEFT JOIN entries e ON e.sink_schema IS NOT DISTINCT FROM s.sink_schema
    AND e.sink_table IS NOT DISTINCT FROM s.sink_table
    AND e.place = s.last_place + 1
