-- uses: shelf_changes, order_placed_detail
WITH counts AS (
    FROM shelf_changes
    QUALIFY 1 = row_number() OVER (
        PARTITION BY sku_id ORDER BY counted_ts DESC, precedence DESC, msg_id DESC
    )
), levels AS (
    SELECT sku_id, counted_stock, counted_ts,
        counted_stock - coalesce(sum(sku_num) FILTER (od_ts > counted_ts), 0)::BIGINT AS stock_left,
        coalesce(sum(sku_num) FILTER (last_ts - od_ts < 604800), 0)::BIGINT AS week_units
    FROM counts
    LEFT JOIN (SELECT *, max(od_ts) OVER () AS last_ts FROM order_placed_detail) USING (sku_id)
    WHERE change_type <> 'delete' AND counted_stock IS NOT NULL
    GROUP BY sku_id, counted_stock, counted_ts
)
SELECT *,
    CASE WHEN stock_left <= 0 THEN 0 WHEN week_units > 0 THEN 7 * stock_left / week_units END
        AS days_left,
    CASE WHEN stock_left <= 0 THEN 'sold_out' WHEN days_left <= 14 THEN 'low' ELSE 'ok' END AS alert
FROM levels
