-- The compared margins whose two texts are not equal.
SELECT * EXCLUDE (left_id, right_id, comparison), CASE
    WHEN left_value IS NOT NULL AND right_value IS NOT NULL THEN 'percent'
    WHEN left_value IS NOT NULL THEN 'left_only'
    WHEN right_value IS NOT NULL THEN 'right_only' END AS difference_kind
FROM compared_cells
WHERE parameter IN ('tk_egthdm_bfr', 'tk_egthdm_aft') AND comparison = 'Not Matched'
