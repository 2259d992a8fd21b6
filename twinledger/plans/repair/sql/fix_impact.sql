-- Left keys by their state against the right table before and after the fixes.
WITH before AS (SELECT esn, event_date, column_name, value FROM margin_cells WHERE side = 'right'),
after AS (
    FROM before ANTI JOIN winning_fixes USING (esn, event_date)
    UNION ALL
    SELECT esn, event_date, column_name, value
    FROM (FROM winning_fixes WHERE change_type = 'upsert')
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (tk_egthdm_bfr, tk_egthdm_aft))
),
states AS (
    SELECT column_name AS parameter,
        CASE WHEN count(b.esn) = 0 THEN 'missing' WHEN bool_or(b.value = l.value) THEN 'matched'
            ELSE 'not_matched' END AS state_before,
        CASE WHEN count(a.esn) = 0 THEN 'missing' WHEN bool_or(a.value = l.value) THEN 'matched'
            ELSE 'not_matched' END AS state_after
    FROM margin_cells l
    LEFT JOIN before b USING (esn, event_date, column_name)
    LEFT JOIN after a USING (esn, event_date, column_name)
    WHERE side = 'left' AND esn IS NOT NULL AND event_date IS NOT NULL
    GROUP BY esn, event_date, column_name
)
SELECT *, count(*) AS events FROM states GROUP BY ALL
