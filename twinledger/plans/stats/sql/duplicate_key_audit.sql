-- Repeated keys with their rows and their distinct rows.
SELECT *, left_rows * right_rows AS paired_rows,
    left_versions > 1 OR right_versions > 1 AS conflicting
FROM (
    SELECT esn, event_date, sum(if(side = 'left', copies, 0))::BIGINT AS left_rows,
        sum(if(side = 'right', copies, 0))::BIGINT AS right_rows,
        count(*) FILTER (side = 'left') AS left_versions,
        count(*) FILTER (side = 'right') AS right_versions
    FROM (SELECT * EXCLUDE id, count(*) AS copies FROM events GROUP BY ALL)
    WHERE esn IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL)
WHERE left_rows > 1 OR right_rows > 1
