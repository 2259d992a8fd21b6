-- Paired values by the first cause that applies.
SELECT column_name, CASE
    WHEN left_value = right_value THEN 'matched'
    WHEN left_value IS NULL AND right_value IS NULL THEN 'both_null'
    WHEN left_value IS NULL THEN 'left_null'
    WHEN right_value IS NULL THEN 'right_null'
    WHEN 'NULL' IN (left_value, right_value) THEN 'null_text'
    WHEN x = y THEN 'number_format'
    WHEN 100 * abs(x - y) <= abs(y) THEN 'small_drift'
    WHEN x <> y THEN 'large_drift'
    WHEN lower(trim(left_value, ' ')) = lower(trim(right_value, ' ')) THEN 'case_or_space'
    ELSE 'other_text' END AS cause, count(*) AS pairs
FROM paired_cells GROUP BY ALL
