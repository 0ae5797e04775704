-- Every stock version with the store that it belongs in.
SELECT * REPLACE (
        strftime(deleted_at, '%Y-%m-%d %H:%M:%S.%f') AS deleted_at,
        strftime(__effective_to_date, '%Y-%m-%d %H:%M:%S.%f') AS __effective_to_date
    ),
    CASE WHEN __is_active = 1 THEN 'active'
        WHEN __effective_to_date < TIMESTAMP '2024-01-01' THEN 'archive'
        ELSE 'recent' END AS store,
    CASE WHEN store = 'archive' THEN date_trunc('month', __effective_to_date)::DATE END AS archive_month
FROM stg_stock
