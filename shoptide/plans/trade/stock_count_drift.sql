-- uses: shelf_changes, order_placed_detail
WITH counts AS (
    SELECT sku_id, counted_ts AS to_ts,
        CASE WHEN change_type <> 'delete' THEN counted_stock END AS to_stock
    FROM shelf_changes
    QUALIFY 1 = row_number() OVER (
        PARTITION BY sku_id, counted_ts ORDER BY precedence DESC, msg_id DESC
    )
), periods AS (
    SELECT sku_id, lag(to_ts) OVER shelf AS from_ts, to_ts,
        lag(to_stock) OVER shelf AS from_stock, to_stock
    FROM counts
    WINDOW shelf AS (PARTITION BY sku_id ORDER BY to_ts)
)
SELECT periods.*,
    coalesce(sum(sku_num), 0)::BIGINT AS units_sold,
    to_stock - from_stock + units_sold AS drift
FROM periods
LEFT JOIN order_placed_detail AS line
    ON line.sku_id = periods.sku_id AND od_ts > from_ts AND od_ts <= to_ts
WHERE from_stock IS NOT NULL AND to_stock IS NOT NULL
GROUP BY periods.sku_id, from_ts, to_ts, from_stock, to_stock
