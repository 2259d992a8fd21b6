-- Breadth-first search from the paired right days.
WITH RECURSIVE right_days AS (SELECT esn, wash_type, day FROM lost_days WHERE side = 'right'),
reached(esn, wash_type, day, pass) USING KEY (esn, wash_type, day) AS (
    SELECT esn, wash_type, day, 1 FROM paired_days WHERE side = 'right'
    UNION ALL
    SELECT DISTINCT r.esn, r.wash_type, r.day, f.pass + 1
    FROM reached f
    JOIN right_days r ON r.esn = f.esn AND r.wash_type = f.wash_type AND abs(r.day - f.day) < 7
    ANTI JOIN recurring.reached s ON s.esn = r.esn AND s.wash_type = r.wash_type AND s.day = r.day
)
SELECT esn, wash_type, day AS wash_date, pass AS forgiven_in
FROM right_days LEFT JOIN reached USING (esn, wash_type, day)
