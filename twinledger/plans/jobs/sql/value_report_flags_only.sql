-- The parameter outputs of the value job without differences, as they read back from CSV.
SELECT parameter, nullif(esn, '') AS esn, event_date, nullif(left_value, '') AS left_value,
    nullif(right_value, '') AS right_value, comparison
FROM compared_cells WHERE parameter IN ('region', 'tk_egthdm_prev')
