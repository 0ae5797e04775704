-- The counts and status of the next customer load.
WITH batch AS (
    SELECT customer_id, full_name, email, phone, city, segment, parent_id, balance, notes, modified_at,
        max(deleted_at) AS deleted_at, max(__data_loaded_at) AS __data_loaded_at,
        last(__source_name ORDER BY __data_loaded_at, __source_name, __entity_name) AS __source_name,
        last(__entity_name ORDER BY __data_loaded_at, __source_name, __entity_name) AS __entity_name,
        list(deleted_at) AS sent_with
    FROM raw_customer
    WHERE __data_loaded_at > coalesce((SELECT max(__data_loaded_at) FROM stg_customer), '-infinity')
    GROUP BY customer_id, full_name, email, phone, city, segment, parent_id, balance, notes, modified_at
), chained AS (
    SELECT *,
        struct_pack(
            customer_id, full_name, email, phone, city, segment, parent_id, balance, notes, modified_at
        ) AS tracked,
        row_number() OVER (
            PARTITION BY customer_id
            ORDER BY is_stored DESC, arrived_at NULLS FIRST, modified_at NULLS FIRST, full_name NULLS FIRST,
                email NULLS FIRST, phone NULLS FIRST, city NULLS FIRST, segment NULLS FIRST,
                parent_id NULLS FIRST, balance NULLS FIRST, notes NULLS FIRST, deleted_at NULLS FIRST,
                __data_loaded_at NULLS FIRST, __source_name NULLS FIRST, __entity_name NULLS FIRST,
                __effective_to_date NULLS FIRST
        ) AS place
    FROM (
        SELECT *, true AS is_stored, __effective_from_date AS arrived_at FROM stg_customer WHERE __is_active = 1
        UNION ALL BY NAME
        SELECT *, false AS is_stored, __data_loaded_at AS arrived_at, modified_at AS __effective_from_date
        FROM batch
    )
), changed AS (
    SELECT * FROM chained
    QUALIFY is_stored OR tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY place)
), started AS (
    SELECT *, max(__effective_from_date) OVER (PARTITION BY customer_id ORDER BY place) AS starts_at
    FROM changed
), linked AS (
    SELECT *, lead(starts_at) OVER versions AS next_start, lead(place) OVER versions IS NULL AS is_last
    FROM started
    WINDOW versions AS (PARTITION BY customer_id ORDER BY place)
), deletes AS (
    SELECT customer_id, max(deleted_at) AS delete_time
    FROM raw_customer
    WHERE deleted_at <= TIMESTAMP '2024-07-01'
        AND deleted_at > (
            SELECT coalesce(max(deleted_at), TIMESTAMP '1900-01-01')
            FROM stg_customer
            WHERE deleted_at::DATE <> '9999-12-01'
        )
    GROUP BY customer_id
), merged AS (
    SELECT v.*,
        CASE WHEN place = max(place) FILTER (
            is_stored OR starts_at IS NULL OR starts_at <= delete_time OR list_contains(sent_with, delete_time)
        )
            OVER (PARTITION BY v.customer_id) THEN delete_time END AS closed_at
    FROM linked v
    LEFT JOIN deletes d ON v.customer_id IS NOT DISTINCT FROM d.customer_id
), counts AS (
    SELECT count(*) FILTER (NOT is_stored AND NOT is_known)::INTEGER AS new,
        count(*) FILTER (NOT is_stored AND is_known)::INTEGER AS updated,
        count(closed_at)::INTEGER AS hard_delete
    FROM (SELECT *, bool_or(is_stored) OVER (PARTITION BY customer_id) AS is_known FROM merged)
)
SELECT ((SELECT count(*) FROM stg_customer) + new + updated)::INTEGER AS row_count, new, updated, hard_delete,
    (SELECT count(*) FROM stg_customer WHERE __is_active <> 1)::INTEGER AS inactive,
    CASE WHEN new + updated + hard_delete > 0 THEN 'Success' ELSE 'Skipped' END AS status
FROM counts
