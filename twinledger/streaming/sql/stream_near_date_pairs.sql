-- Reported days of the two sides under a week apart.
WITH days AS (
    SELECT DISTINCT side, esn, wash_type, day FROM wash_feed JOIN dates ON text = wash_date
)
SELECT esn, wash_type, l.day AS left_date, r.day AS right_date, abs(l.day - r.day)::INT AS date_diff
FROM days l JOIN days r USING (esn, wash_type)
WHERE l.side = 'left' AND r.side = 'right' AND abs(l.day - r.day) < 7
