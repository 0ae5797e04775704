-- The periods in which a customer's city and segment stay the same.
WITH marked AS (
    SELECT *, row_number() OVER versions AS place,
        CASE WHEN city IS NOT DISTINCT FROM lag(city) OVER versions
            AND segment IS NOT DISTINCT FROM lag(segment) OVER versions
            AND __effective_from_date <= lag(__effective_to_date) OVER versions + INTERVAL 1 MINUTE
        THEN 0 ELSE 1 END AS opens
    FROM (SELECT DISTINCT * FROM stg_customer)
    WHERE customer_id IS NOT NULL AND __effective_from_date IS NOT NULL AND __effective_to_date IS NOT NULL
    WINDOW versions AS (
        PARTITION BY customer_id
        ORDER BY __effective_from_date, __effective_to_date, city NULLS FIRST, segment NULLS FIRST, __is_active
    )
)
SELECT customer_id, period_no, city, segment, count(*) AS versions,
    min(__effective_from_date) AS __effective_from_date,
    strftime(max(__effective_to_date), '%Y-%m-%d %H:%M:%S.%f') AS __effective_to_date,
    bool_or(__is_active = 1)::INTEGER AS __is_active
FROM (SELECT *, (sum(opens) OVER (PARTITION BY customer_id ORDER BY place))::BIGINT AS period_no FROM marked)
GROUP BY customer_id, period_no, city, segment
