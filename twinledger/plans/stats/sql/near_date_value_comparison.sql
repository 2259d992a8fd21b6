-- Each missing left event against the missing right events on the nearest date.
WITH dated AS (FROM lost_events JOIN dates ON text = event_date)
SELECT esn, event_type, l.day AS left_date, r.day AS right_date, (l.day - r.day)::INT AS date_diff,
    if(l.tk_egthdm_bfr = r.tk_egthdm_bfr, 'Matched', 'Not Matched') AS bfr_comparison,
    if(l.tk_egthdm_aft = r.tk_egthdm_aft, 'Matched', 'Not Matched') AS aft_comparison
FROM dated l JOIN dated r USING (esn, event_type)
WHERE l.side = 'left' AND r.side = 'right' AND abs(l.day - r.day) < 7
QUALIFY rank() OVER (PARTITION BY l.id ORDER BY abs(l.day - r.day), r.day DESC) = 1
