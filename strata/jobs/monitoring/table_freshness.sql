-- Each sink's latest outcome and whether it is stale.
WITH entries AS (
    SELECT *, row_number() OVER (
        PARTITION BY sink_schema, sink_table
        ORDER BY log_date, process_type NULLS FIRST, source_schema NULLS FIRST, source_table NULLS FIRST,
            row_count NULLS FIRST, new NULLS FIRST, updated NULLS FIRST, inactive NULLS FIRST,
            status NULLS FIRST, status_message NULLS FIRST
    ) AS place
    FROM (SELECT DISTINCT * FROM staging_log)
)
SELECT sink_schema, sink_table, last(status ORDER BY place) AS last_status, max(log_date) AS last_run_at,
    max(log_date) FILTER (status IN ('Success', 'Skipped')) AS last_good_at,
    last(row_count ORDER BY place) FILTER (status = 'Success') AS row_count,
    last_good_at IS NULL OR last_good_at < (SELECT max(log_date) FROM staging_log) - INTERVAL 48 HOUR AS is_stale
FROM entries
GROUP BY sink_schema, sink_table
