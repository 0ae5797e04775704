-- The customer history after one ingest run; customers that it does not touch keep their rows.
WITH batch AS (
    SELECT customer_id, full_name, email, phone, city, segment, parent_id, balance, notes, modified_at,
        max(deleted_at) AS deleted_at, max(__data_loaded_at) AS __data_loaded_at,
        last(__source_name ORDER BY __data_loaded_at, __source_name, __entity_name) AS __source_name,
        last(__entity_name ORDER BY __data_loaded_at, __source_name, __entity_name) AS __entity_name,
        list(deleted_at) AS sent_with
    FROM customer_delivery
    WHERE __data_loaded_at > coalesce((SELECT max(__data_loaded_at) FROM stg_customer), '-infinity')
    GROUP BY customer_id, full_name, email, phone, city, segment, parent_id, balance, notes, modified_at
), deletes AS (
    SELECT customer_id, max(deleted_at) AS delete_time
    FROM customer_delivery
    WHERE deleted_at <= TIMESTAMP '2024-05-01 01:00:00'
        AND deleted_at > (
            SELECT coalesce(max(deleted_at), TIMESTAMP '1900-01-01')
            FROM stg_customer
            WHERE deleted_at::DATE <> '9999-12-01'
        )
    GROUP BY customer_id
), stored AS (
    SELECT *, __is_active = 1 AND EXISTS (
        SELECT 1 FROM (SELECT customer_id FROM batch UNION SELECT customer_id FROM deletes) t
        WHERE t.customer_id IS NOT DISTINCT FROM s.customer_id
    ) AS is_chained
    FROM stg_customer s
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
        SELECT *, true AS is_stored, __effective_from_date AS arrived_at FROM stored WHERE is_chained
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
), merged AS (
    SELECT v.*,
        CASE WHEN place = max(place) FILTER (
            is_stored OR starts_at IS NULL OR starts_at <= delete_time OR list_contains(sent_with, delete_time)
        )
            OVER (PARTITION BY v.customer_id) THEN delete_time END AS closed_at
    FROM linked v
    LEFT JOIN deletes d ON v.customer_id IS NOT DISTINCT FROM d.customer_id
), history AS (
    SELECT customer_id, full_name, email, phone, city, segment, parent_id, balance, notes, modified_at,
        coalesce(closed_at, deleted_at) AS deleted_at, __data_loaded_at, __source_name, __entity_name,
        starts_at AS __effective_from_date,
        CASE WHEN closed_at IS NOT NULL THEN greatest(starts_at, closed_at)
            WHEN is_last THEN TIMESTAMP '9999-12-01'
            ELSE greatest(starts_at, next_start - INTERVAL 1 MINUTE) END AS __effective_to_date,
        (is_last AND closed_at IS NULL)::INTEGER AS __is_active
    FROM merged
    UNION ALL BY NAME
    SELECT * EXCLUDE (is_chained) FROM stored WHERE NOT is_chained
)
SELECT * REPLACE (
    strftime(deleted_at, '%Y-%m-%d %H:%M:%S.%f') AS deleted_at,
    strftime(__effective_to_date, '%Y-%m-%d %H:%M:%S.%f') AS __effective_to_date
)
FROM history
