-- The distinct keys of each source record number on both sides, and how they differ.
WITH records AS (
    SELECT org_key_column,
        coalesce(list(DISTINCT [esn, event_date]) FILTER (side = 'left'), []) AS l,
        coalesce(list(DISTINCT [esn, event_date]) FILTER (side = 'right'), []) AS r
    FROM events WHERE org_key_column <> 'NULL' GROUP BY ALL
)
SELECT org_key_column, len(l) AS left_keys, len(r) AS right_keys,
    if(len(l) = 1, l[1][1], NULL) AS left_esn, if(len(l) = 1, l[1][2], NULL) AS left_date,
    if(len(r) = 1, r[1][1], NULL) AS right_esn, if(len(r) = 1, r[1][2], NULL) AS right_date,
    CASE WHEN len(r) = 0 THEN 'only_left' WHEN len(l) = 0 THEN 'only_right'
        WHEN len(l) + len(r) > 2 THEN 'several_keys'
        WHEN left_esn IS DISTINCT FROM right_esn
            THEN if(left_date IS DISTINCT FROM right_date, 'both_changed', 'serial_changed')
        ELSE if(left_date IS DISTINCT FROM right_date, 'date_changed', 'same') END AS status,
    (a.day - b.day)::INT AS date_diff
FROM records
LEFT JOIN dates a ON a.text = if(len(l) = 1, l[1][2], NULL)
LEFT JOIN dates b ON b.text = if(len(r) = 1, r[1][2], NULL)
