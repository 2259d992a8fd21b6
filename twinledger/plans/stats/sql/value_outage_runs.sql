-- Islands of consecutive shared events that are blank on the same side.
WITH shared AS (
    SELECT column_name AS parameter, esn, day, CASE
        WHEN count(value) = 0 THEN NULL
        WHEN count(value) FILTER (side = 'left') = 0 THEN 'left'
        WHEN count(value) FILTER (side = 'right') = 0 THEN 'right' END AS blank_side
    FROM margin_cells JOIN dates ON text = event_date
    WHERE esn IS NOT NULL GROUP BY column_name, esn, day HAVING count(DISTINCT side) = 2
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY parameter, esn ORDER BY day)
        - row_number() OVER (PARTITION BY parameter, esn, blank_side ORDER BY day) AS island
    FROM shared
)
SELECT parameter, esn, min(day) AS first_date, max(day) AS last_date, blank_side, count(*) AS events
FROM islands WHERE blank_side IS NOT NULL
GROUP BY parameter, esn, blank_side, island HAVING count(*) > 1
