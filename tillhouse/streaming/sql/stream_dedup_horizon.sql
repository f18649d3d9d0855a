WITH RECURSIVE kept AS (
    SELECT order_item_id, load_day, source_file, source_row, false AS is_repeat
    FROM cleaned_lines WHERE arrival = 1 AND order_item_id IS NOT NULL
    UNION ALL
    SELECT l.order_item_id, l.load_day, l.source_file, l.source_row, true
    FROM kept JOIN cleaned_lines l ON l.order_item_id = kept.order_item_id AND l.load_day > kept.load_day + 7
    QUALIFY arrival = min(arrival) OVER (PARTITION BY l.order_item_id)
)
SELECT * FROM kept
