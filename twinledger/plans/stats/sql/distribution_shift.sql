-- The largest gap between the two sides' cumulative shares.
WITH shares AS (
    SELECT column_name AS parameter, base_family, side,
        count(*) FILTER (side = 'left') OVER upto / count(*) FILTER (side = 'left') OVER whole
        - count(*) FILTER (side = 'right') OVER upto / count(*) FILTER (side = 'right') OVER whole
        AS gap
    FROM margin_cells WHERE number IS NOT NULL
    WINDOW whole AS (PARTITION BY column_name, base_family), upto AS (whole ORDER BY number)
)
SELECT parameter, base_family, count(*) FILTER (side = 'left') AS left_count,
    count(*) FILTER (side = 'right') AS right_count, max(abs(gap)) AS distance
FROM shares GROUP BY ALL HAVING count(DISTINCT side) = 2
