-- What each write mode leaves in a new and in an existing table of payments.
WITH cases (write_mode, existed, has_old, has_new) AS (
    VALUES ('overwrite', false, false, true), ('append', false, false, true),
        ('error', false, false, true), ('ignore', false, false, true),
        ('overwrite', true, false, true), ('append', true, true, true),
        ('error', true, true, false), ('ignore', true, true, false)
)
SELECT write_mode, existed, existed AND write_mode = 'error' AS refused,
    count(__data_loaded_at) AS row_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount_total
FROM cases
LEFT JOIN raw_payment ON CASE WHEN __data_loaded_at < TIMESTAMP '2024-05-01' THEN has_old ELSE has_new END
GROUP BY write_mode, existed
