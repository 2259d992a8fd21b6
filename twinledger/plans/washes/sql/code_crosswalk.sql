-- Pairs of codes on the keys that each side holds exactly once.
WITH single AS (FROM washes QUALIFY count(*) OVER (PARTITION BY side, esn, wash_date) = 1),
codes AS (
    FROM single
    UNPIVOT INCLUDE NULLS (code FOR column_name IN (wash_type, source_type, engine_family))
),
counted AS (
    SELECT column_name, l.code AS left_value, r.code AS right_value, count(*) AS pairs
    FROM codes l JOIN codes r USING (esn, wash_date, column_name)
    WHERE l.side = 'left' AND r.side = 'right' GROUP BY ALL
)
SELECT *, pairs / sum(pairs) OVER code AS share, pairs = max(pairs) OVER code AS is_usual
FROM counted WINDOW code AS (PARTITION BY column_name, left_value)
