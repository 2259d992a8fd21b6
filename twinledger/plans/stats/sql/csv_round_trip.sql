-- The right extract, with empty text as null.
SELECT nullif(COLUMNS(*), '') AS "\0" FROM (
    SELECT esn, event_date, event_type, tk_egthdm_bfr, tk_egthdm_aft, operator_name, country,
        shift_cause, remarks
    FROM stats_right)
