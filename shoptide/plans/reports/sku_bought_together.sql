-- uses: order_placed_detail
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY sku_id) AS baskets
    FROM (SELECT DISTINCT order_id, sku_id FROM order_placed_detail WHERE sku_id IS NOT NULL)
)
SELECT a.sku_id,
    row_number() OVER (PARTITION BY a.sku_id ORDER BY count(*) DESC, b.sku_id)::INT AS place,
    b.sku_id AS other_sku_id,
    count(*) AS together_ct,
    count(*) / a.baskets AS confidence,
    confidence / (b.baskets / (SELECT count(DISTINCT order_id) FROM items)) AS lift
FROM items AS a JOIN items AS b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id
GROUP BY a.sku_id, a.baskets, b.sku_id, b.baskets
QUALIFY place <= 10
