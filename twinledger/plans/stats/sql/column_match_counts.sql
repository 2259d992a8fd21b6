-- Matched and unmatched compared rows of every column.
WITH names AS (
    SELECT parameter
    FROM (SELECT count(COLUMNS(* EXCLUDE (id, side, esn, event_date))) AS "\0" FROM events)
    UNPIVOT (filled FOR parameter IN (COLUMNS(*)))
)
SELECT parameter AS column_name, count(*) FILTER (comparison = 'Matched') AS matched,
    count(*) FILTER (comparison = 'Not Matched') AS not_matched,
    avg((comparison = 'Matched')::INT) AS match_rate
FROM names LEFT JOIN compared_cells USING (parameter) GROUP BY ALL
