-- Both margins of every compared row, with flags and differences.
SELECT b.esn, b.event_date, b.left_value AS tk_egthdm_bfr_left, a.left_value AS tk_egthdm_aft_left,
    b.right_value AS tk_egthdm_bfr_right, a.right_value AS tk_egthdm_aft_right,
    b.comparison AS tk_egthdm_bfr_comparison, b.difference AS tk_egthdm_bfr_difference,
    a.comparison AS tk_egthdm_aft_comparison, a.difference AS tk_egthdm_aft_difference
FROM compared_cells b
JOIN compared_cells a ON a.left_id = b.left_id AND a.right_id IS NOT DISTINCT FROM b.right_id
WHERE b.parameter = 'tk_egthdm_bfr' AND a.parameter = 'tk_egthdm_aft'
