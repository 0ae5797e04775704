-- Nulls, distinct values, top frequency, blanks and length of each business column of the raw customers.
WITH profiled(column_name, is_text) AS (
    VALUES ('customer_id', false), ('full_name', true), ('email', true), ('phone', true), ('city', true),
        ('segment', true), ('parent_id', false), ('balance', false), ('notes', true), ('modified_at', false)
), cells AS (
    SELECT column_name, cell, count(cell) OVER (PARTITION BY column_name, cell) AS alike
    FROM (SELECT COLUMNS(*)::TEXT FROM raw_customer)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(alike) AS row_count, count(alike) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count, coalesce(max(alike), 0) AS top_count,
    CASE WHEN is_text THEN count(*) FILTER (regexp_full_match(cell, ' *')) END AS blank_count,
    CASE WHEN is_text THEN max(length(cell))::INTEGER END AS max_length
FROM profiled
LEFT JOIN cells USING (column_name)
GROUP BY column_name, is_text
