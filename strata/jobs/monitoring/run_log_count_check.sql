-- The incremental loads whose logged size is not the previous size plus the added rows.
WITH entries AS (
    SELECT *, row_number() OVER (
        PARTITION BY sink_schema, sink_table
        ORDER BY log_date, process_type NULLS FIRST, source_schema NULLS FIRST, source_table NULLS FIRST,
            row_count NULLS FIRST, new NULLS FIRST, updated NULLS FIRST, inactive NULLS FIRST,
            status NULLS FIRST, status_message NULLS FIRST
    ) AS place
    FROM (SELECT DISTINCT * FROM staging_log WHERE status = 'Success' AND row_count IS NOT NULL)
)
SELECT sink_schema, sink_table, log_date, row_count,
    lag(row_count::BIGINT) OVER (PARTITION BY sink_schema, sink_table ORDER BY place)
        + coalesce(new, 0) + coalesce(updated, 0) AS expected_rows,
    row_count - expected_rows AS surplus
FROM entries
QUALIFY process_type = 'SCD' AND surplus <> 0
