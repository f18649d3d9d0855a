-- What compaction must preserve. How many files it leaves is not fixed.
SELECT date_trunc('month', load_day)::DATE AS load_month, count(*) AS row_count,
       count(DISTINCT source_file) AS source_files, coalesce(sum(order_item_id), 0)::DECIMAL(38, 0) AS key_sum
FROM cleaned_lines
GROUP BY 1
