-- Each day belongs to the latest day, not after it, that has no near predecessor.
WITH days AS (
    SELECT DISTINCT side, esn, wash_type, day FROM washes
    WHERE esn IS NOT NULL AND wash_type IS NOT NULL AND day IS NOT NULL
),
starts AS (
    SELECT DISTINCT esn, wash_type, day AS first_date FROM days w
    ANTI JOIN days o ON o.esn = w.esn AND o.wash_type = w.wash_type
        AND w.day - o.day BETWEEN 1 AND 6
),
clusters AS (
    SELECT w.esn, w.wash_type, first_date, max(day) AS last_date,
        count(*) FILTER (side = 'left') AS left_dates,
        count(*) FILTER (side = 'right') AS right_dates
    FROM days w
    ASOF JOIN starts s ON s.esn = w.esn AND s.wash_type = w.wash_type AND day >= first_date
    GROUP BY ALL
)
SELECT *, CASE WHEN right_dates = 0 THEN 'left_only' WHEN left_dates = 0 THEN 'right_only'
    WHEN left_dates = right_dates THEN 'balanced' ELSE 'unbalanced' END AS status
FROM clusters
