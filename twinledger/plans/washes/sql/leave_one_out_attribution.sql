-- Unmatched washes that find an unmatched counterpart once one column is ignored.
WITH trials AS (
    SELECT column_name, side, esn,
        if(position = 2, '', wash_date) AS a, if(position = 3, '', wash_type) AS b,
        if(position = 4, '', source_type) AS c, if(position = 5, '', engine_family) AS d
    FROM matched_depths JOIN wash_columns ON depth < 5 AND position > 1
),
outcomes AS (
    SELECT column_name, side, EXISTS (
        FROM trials o WHERE o.side <> t.side AND o.column_name = t.column_name AND o.esn = t.esn
            AND o.a = t.a AND o.b = t.b AND o.c = t.c AND o.d = t.d) AS recovered
    FROM trials t
)
SELECT column_name AS ignored_column,
    count(*) FILTER (recovered AND side = 'left') AS left_recovered,
    count(*) FILTER (recovered AND side = 'right') AS right_recovered,
    count(*) FILTER (NOT recovered) AS still_unmatched
FROM wash_columns LEFT JOIN outcomes USING (column_name) WHERE position > 1 GROUP BY ALL
