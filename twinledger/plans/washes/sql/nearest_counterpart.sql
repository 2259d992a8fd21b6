-- The other side's washes just before and after each missing day of an engine.
WITH days AS (SELECT DISTINCT side, esn, day FROM washes WHERE esn IS NOT NULL AND day IS NOT NULL),
around AS (
    SELECT w.side, w.esn, w.day AS wash_date,
        max(o.day) FILTER (o.day < w.day) AS previous_date,
        min(o.day) FILTER (o.day > w.day) AS next_date
    FROM days w LEFT JOIN days o ON o.esn = w.esn AND o.side <> w.side
    GROUP BY ALL HAVING count(*) FILTER (o.day = w.day) = 0
)
SELECT *, (wash_date - CASE
    WHEN next_date IS NULL OR wash_date - previous_date < next_date - wash_date THEN previous_date
    ELSE next_date END)::INT AS nearest_gap
FROM around
