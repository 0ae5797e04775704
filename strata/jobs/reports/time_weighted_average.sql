-- Each site's stock per month, weighted by how long every version held.
WITH spans AS (
    SELECT site_code, on_hand, first_day,
        epoch_us(least(__effective_to_date + INTERVAL 1 MINUTE, first_day + INTERVAL 1 MONTH))
            - epoch_us(greatest(__effective_from_date, first_day)) AS held,
        epoch_us(first_day + INTERVAL 1 MONTH) - epoch_us(first_day) AS month_length
    FROM (SELECT DISTINCT * FROM stg_stock WHERE on_hand IS NOT NULL)
    JOIN generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 MONTH) months (first_day)
        ON __effective_from_date < first_day + INTERVAL 1 MONTH
            AND first_day < __effective_to_date + INTERVAL 1 MINUTE
)
SELECT site_code, first_day::DATE AS month, count(*) AS versions,
    sum(on_hand::HUGEINT * held)::DOUBLE / month_length AS average_on_hand
FROM spans
WHERE held > 0
GROUP BY site_code, first_day, month_length
