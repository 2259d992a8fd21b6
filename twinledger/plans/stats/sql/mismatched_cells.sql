-- Paired values that are not equal.
SELECT esn, event_date, column_name, left_value, right_value, CASE
    WHEN left_value IS NULL AND right_value IS NULL THEN 'both_null'
    WHEN left_value IS NULL THEN 'left_null' WHEN right_value IS NULL THEN 'right_null'
    ELSE 'different' END AS kind
FROM paired_cells WHERE (left_value = right_value) IS NOT TRUE
