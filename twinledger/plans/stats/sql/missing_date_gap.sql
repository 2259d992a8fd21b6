-- Each engine's missing left events against its missing right events.
WITH dated AS (FROM lost_events LEFT JOIN dates ON text = event_date[:10])
SELECT esn, l.event_date AS event_date_left, r.event_date AS event_date_right,
    (l.day - r.day)::INT AS date_diff
FROM (FROM dated WHERE side = 'left') l FULL JOIN (FROM dated WHERE side = 'right') r USING (esn)
