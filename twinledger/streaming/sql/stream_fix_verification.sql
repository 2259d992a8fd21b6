-- Winning fixes against the left rows of their key.
SELECT esn, event_date, fix_id, change_type, count(l.id) > 0 AS on_left,
    CASE WHEN change_type = 'upsert' THEN
        if(bool_or(l.tk_egthdm_bfr = f.tk_egthdm_bfr), 'Matched', 'Not Matched')
    END AS bfr_comparison,
    CASE WHEN change_type = 'upsert' THEN
        if(bool_or(l.tk_egthdm_aft = f.tk_egthdm_aft), 'Matched', 'Not Matched')
    END AS aft_comparison
FROM winning_fixes f LEFT JOIN left_events l USING (esn, event_date)
GROUP BY esn, event_date, fix_id, change_type
