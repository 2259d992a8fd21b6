-- Each engine's rows, its missing rows and the span of these.
SELECT *, CASE WHEN right_rows = 0 THEN 'left_only' WHEN left_rows = 0 THEN 'right_only'
    WHEN only_left + only_right = 0 THEN 'complete' ELSE 'partial' END AS status
FROM (
    SELECT esn,
        count(*) FILTER (NOT lost AND side = 'left') AS left_rows,
        count(*) FILTER (NOT lost AND side = 'right') AS right_rows,
        count(*) FILTER (lost AND side = 'left') AS only_left,
        count(*) FILTER (lost AND side = 'right') AS only_right,
        min(day) FILTER (lost) AS first_missing, max(day) FILTER (lost) AS last_missing
    FROM (SELECT *, false AS lost FROM washes UNION ALL SELECT *, true FROM lost_washes)
    WHERE esn IS NOT NULL GROUP BY esn)
