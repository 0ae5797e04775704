-- The run log per day, sink schema and kind of load.
SELECT log_date::DATE AS day, sink_schema, process_type, count(*) AS runs,
    count(*) FILTER (status = 'Success') AS successes,
    count(*) FILTER (status = 'Skipped') AS skips,
    count(*) FILTER (status = 'Fail') AS failures,
    count(DISTINCT sink_table) AS sinks,
    coalesce(sum(new) FILTER (status = 'Success'), 0)::BIGINT AS new_rows,
    coalesce(sum(updated) FILTER (status = 'Success'), 0)::BIGINT AS updated_rows
FROM (SELECT DISTINCT * FROM staging_log)
GROUP BY ALL
