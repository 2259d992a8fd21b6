-- Both passes of forgiveness, repeated for each tolerance.
WITH tolerances AS (SELECT unnest(generate_series(1, 14))::INT AS t),
paired AS (
    SELECT DISTINCT t, w.*
    FROM lost_days w
    JOIN lost_days o ON o.side <> w.side AND o.esn = w.esn AND o.wash_type = w.wash_type
    JOIN tolerances ON abs(o.day - w.day) < t
),
unpaired AS (
    FROM (SELECT *, unnest(generate_series(1, 14)) AS t FROM lost_washes)
    ANTI JOIN paired USING (t, side, esn, wash_type, day)
),
outcomes AS (
    SELECT t, side, EXISTS (
        FROM paired p WHERE p.t = w.t AND p.side = 'right' AND p.esn = w.esn
            AND p.wash_type = w.wash_type AND abs(p.day - w.day) < w.t) AS reached
    FROM unpaired w
)
SELECT t AS tolerance_days, count(*) FILTER (side = 'left') AS final_only_left,
    count(*) FILTER (side = 'right') AS right_after_round_one,
    count(*) FILTER (side = 'right' AND NOT reached) AS final_only_right
FROM tolerances LEFT JOIN outcomes USING (t) GROUP BY t
