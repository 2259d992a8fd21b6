-- The keys whose sets of versions differ, what to do about each, and its rows before and after.
WITH spelled AS MATERIALIZED (
    SELECT id, side, esn, event_date, column_name, position, CASE WHEN side = 'right' THEN value
        WHEN column_name = 'engine_family' THEN base_family
        WHEN column_name = 'esn_run_no' THEN regexp_replace(value, '^R', '') ELSE value END AS value
    FROM cells
    JOIN (SELECT column_name, row_number() OVER () AS position FROM (DESCRIBE stats_left))
        USING (column_name)
    WHERE esn IS NOT NULL AND event_date IS NOT NULL
),
keys AS (
    SELECT esn, event_date, count(*) FILTER (side = 'right') AS rows_before,
        list_sort(coalesce(list(DISTINCT version) FILTER (side = 'left'), [])) AS l,
        list_sort(coalesce(list(DISTINCT version) FILTER (side = 'right'), [])) AS r,
        CASE WHEN len(l) > 1 THEN 'review' WHEN len(l) = 0 THEN 'delete'
            WHEN len(r) = 0 THEN 'insert' ELSE 'update' END AS action
    FROM (
        SELECT id, side, esn, event_date, list(value ORDER BY position) AS version
        FROM spelled GROUP BY ALL)
    GROUP BY esn, event_date
),
changed AS (
    SELECT esn, event_date, string_agg(column_name, ',' ORDER BY position) AS names
    FROM (
        SELECT DISTINCT esn, event_date, column_name, position
        FROM spelled l JOIN spelled r USING (esn, event_date, column_name, position)
        WHERE l.side = 'left' AND r.side = 'right' AND l.value IS DISTINCT FROM r.value)
    GROUP BY ALL
)
SELECT esn, event_date, action, if(action = 'update', names, NULL) AS changed_columns, rows_before,
    CASE action WHEN 'review' THEN rows_before WHEN 'delete' THEN 0 ELSE 1 END AS rows_after
FROM keys LEFT JOIN changed USING (esn, event_date)
WHERE l IS DISTINCT FROM r
