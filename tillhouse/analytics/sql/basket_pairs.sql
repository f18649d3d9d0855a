WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_key) AS n FROM basket_contents)
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS order_count,
       order_count / a.n AS confidence_a_b, order_count / b.n AS confidence_b_a,
       order_count * (SELECT count(DISTINCT order_id) FROM items) / (a.n * b.n) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_key < b.product_key
GROUP BY a.product_key, b.product_key, a.n, b.n
HAVING count(*) >= 5
