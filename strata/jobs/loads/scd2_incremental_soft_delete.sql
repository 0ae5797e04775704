-- The subscription history after a merge that carries delete flags without comparing them.
WITH batch AS (
    SELECT subscription_id, customer_id, plan_code, seats, monthly_fee, auto_renew, renews_on, promo_code,
        modified_at,
        max(__is_deleted) AS __is_deleted, max(__deleted_at) AS __deleted_at,
        max(__data_loaded_at) AS __data_loaded_at,
        last(__source_name ORDER BY __data_loaded_at, __source_name, __entity_name) AS __source_name,
        last(__entity_name ORDER BY __data_loaded_at, __source_name, __entity_name) AS __entity_name
    FROM raw_subscription
    WHERE __data_loaded_at > coalesce((SELECT max(__data_loaded_at) FROM stg_subscription), '-infinity')
    GROUP BY subscription_id, customer_id, plan_code, seats, monthly_fee, auto_renew, renews_on, promo_code,
        modified_at
), chained AS (
    SELECT *,
        struct_pack(
            subscription_id, customer_id, plan_code, seats, monthly_fee, auto_renew, renews_on, promo_code,
            modified_at
        ) AS tracked,
        row_number() OVER (
            PARTITION BY subscription_id
            ORDER BY is_stored DESC, arrived_at NULLS FIRST, modified_at NULLS FIRST, customer_id NULLS FIRST,
                plan_code NULLS FIRST, seats NULLS FIRST, monthly_fee NULLS FIRST, auto_renew NULLS FIRST,
                renews_on NULLS FIRST, promo_code NULLS FIRST, __is_deleted NULLS FIRST,
                __deleted_at NULLS FIRST, __data_loaded_at NULLS FIRST, __source_name NULLS FIRST,
                __entity_name NULLS FIRST, __effective_to_date NULLS FIRST
        ) AS place
    FROM (
        SELECT *, true AS is_stored, __effective_from_date AS arrived_at FROM stg_subscription WHERE __is_active = 1
        UNION ALL BY NAME
        SELECT *, false AS is_stored, __data_loaded_at AS arrived_at,
            modified_at + INTERVAL 1 SECOND AS __effective_from_date
        FROM batch
    )
), changed AS (
    SELECT * FROM chained
    QUALIFY is_stored OR tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY subscription_id ORDER BY place)
), started AS (
    SELECT *, max(__effective_from_date) OVER (PARTITION BY subscription_id ORDER BY place) AS starts_at
    FROM changed
), linked AS (
    SELECT *, lead(starts_at) OVER versions AS next_start, lead(place) OVER versions IS NULL AS is_last
    FROM started
    WINDOW versions AS (PARTITION BY subscription_id ORDER BY place)
), history AS (
    SELECT subscription_id, customer_id, plan_code, seats, monthly_fee, auto_renew, renews_on, promo_code,
        modified_at, __is_deleted, __deleted_at, __data_loaded_at, __source_name, __entity_name,
        starts_at AS __effective_from_date,
        CASE WHEN is_last THEN TIMESTAMP '9999-12-01'
            ELSE greatest(starts_at, next_start - to_seconds(CASE WHEN is_stored THEN 61 ELSE 60 END))
        END AS __effective_to_date,
        is_last::INTEGER AS __is_active
    FROM linked
    UNION ALL BY NAME
    SELECT * FROM stg_subscription WHERE __is_active <> 1
)
SELECT * REPLACE (strftime(__effective_to_date, '%Y-%m-%d %H:%M:%S.%f') AS __effective_to_date)
FROM history
