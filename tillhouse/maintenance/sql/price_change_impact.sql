WITH observed AS (
    SELECT min(fecha) AS first_day, max(fecha) AS last_day FROM facts
    WHERE fecha <= (SELECT max(load_day) FROM cleaned_orders)
),
changes AS (
    SELECT new.product_id, new.valid_from AS changed_on,
           old.precio_unitario AS price_before, new.precio_unitario AS price_after,
           old.valid_from AS since, coalesce(new.valid_to, new.valid_from + 28) AS till
    FROM product_price_history old
    JOIN product_price_history new ON new.product_id = old.product_id AND new.version = old.version + 1
),
days AS (
    SELECT changes.*, step, changed_on + step::INTEGER AS day,
           coalesce(day >= since AND day < till AND day BETWEEN first_day AND last_day, false) AS counts
    FROM changes, observed, range(-28, 28) steps(step)
),
sold AS (
    SELECT product_id, changed_on, price_before, price_after,
           (count(DISTINCT day) FILTER (counts AND step < 0))::INTEGER AS days_before,
           (count(DISTINCT day) FILTER (counts AND step >= 0))::INTEGER AS days_after,
           coalesce(sum(cantidad) FILTER (counts AND step < 0), 0)::BIGINT AS units_before,
           coalesce(sum(cantidad) FILTER (counts AND step >= 0), 0)::BIGINT AS units_after
    FROM days LEFT JOIN facts ON product_key = product_id AND fecha = day
    GROUP BY ALL
),
rates AS (
    SELECT *, units_before / nullif(days_before, 0) AS rate_before, units_after / nullif(days_after, 0) AS rate_after
    FROM sold
)
SELECT * EXCLUDE (rate_before, rate_after),
       (rate_after - rate_before) / nullif(rate_after + rate_before, 0)
       * (price_after + price_before)::DOUBLE / (price_after - price_before)::DOUBLE AS elasticity
FROM rates
