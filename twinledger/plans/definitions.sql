-- Terms that the statements in the sql folders share.
WITH
-- Every text in a date column, whole or cut to ten characters, that names a real day.
dates AS (
    SELECT DISTINCT text, try_cast(text AS DATE) AS day
    FROM (
        SELECT wash_date AS text FROM wash_left
        UNION SELECT wash_date FROM wash_right
        UNION SELECT wash_date FROM wash_feed
        UNION SELECT event_date[:10] FROM stats_left
        UNION SELECT event_date[:10] FROM stats_right
    )
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) >= DATE '0001-01-01'
),
washes AS (
    SELECT w.*, day, trim(split_part(engine_family, '-', 1), ' ') AS base_family
    FROM (SELECT 'left' AS side, * FROM wash_left UNION ALL SELECT 'right', * FROM wash_right) w
    LEFT JOIN dates ON text = wash_date
),
-- The washes with the left family reduced to its base.
comparable_washes AS (
    SELECT side, esn, wash_date, wash_type, source_type, engine_family AS raw_family,
        if(side = 'left', base_family, engine_family) AS engine_family
    FROM washes
),
-- For each wash, how many leading columns it shares with some wash of the other side.
matched_depths AS (
    SELECT *, CASE
        WHEN NOT EXISTS (FROM comparable_washes o WHERE o.side <> w.side AND o.esn = w.esn) THEN 0
        ELSE coalesce((
            SELECT max(CASE
                WHEN (o.wash_type = w.wash_type) IS NOT TRUE THEN 2
                WHEN (o.source_type = w.source_type) IS NOT TRUE THEN 3
                WHEN (o.engine_family = w.engine_family) IS NOT TRUE THEN 4
                ELSE 5 END)
            FROM comparable_washes o
            WHERE o.side <> w.side AND o.esn = w.esn AND o.wash_date = w.wash_date), 1)
        END AS depth
    FROM comparable_washes w
),
wash_columns(position, column_name) AS (
    VALUES (1, 'esn'), (2, 'wash_date'), (3, 'wash_type'), (4, 'source_type'), (5, 'engine_family')
),
unmatched_by_prefix AS (
    SELECT position, column_name,
        count(*) FILTER (side = 'left') AS left_unmatched,
        count(*) FILTER (side = 'right') AS right_unmatched,
        count(side) AS unmatched
    FROM wash_columns LEFT JOIN matched_depths ON depth < position
    GROUP BY ALL
),
lost_washes AS (
    FROM washes w
    ANTI JOIN washes o ON o.side <> w.side AND o.esn = w.esn AND o.wash_date = w.wash_date
),
lost_days AS (
    SELECT DISTINCT side, esn, wash_type, day FROM lost_washes
    WHERE esn IS NOT NULL AND wash_type IS NOT NULL AND day IS NOT NULL
),
paired_days AS (
    FROM lost_days w
    SEMI JOIN lost_days o ON o.side <> w.side AND o.esn = w.esn AND o.wash_type = w.wash_type
        AND abs(o.day - w.day) < 7
),
near_wash_pairs AS (
    SELECT DISTINCT l.esn, l.wash_type, l.wash_date AS wash_date_left,
        l.source_type AS source_type_left, l.engine_family AS engine_family_left,
        r.wash_date AS wash_date_right, r.source_type AS source_type_right,
        r.engine_family AS engine_family_right, abs(l.day - r.day)::INT AS date_diff
    FROM lost_washes l JOIN lost_washes r ON l.esn = r.esn AND l.wash_type = r.wash_type
    WHERE l.side = 'left' AND r.side = 'right' AND abs(l.day - r.day) < 7
),
unforgiven_washes AS (
    FROM lost_washes w
    ANTI JOIN paired_days p ON p.side = w.side AND p.esn = w.esn AND p.wash_type = w.wash_type
        AND abs(p.day - w.day) < if(w.side = 'left', 1, 7)
),
-- The statistics with their common columns, the left dates cut, and a number for each row.
events AS MATERIALIZED (
    SELECT row_number() OVER () AS id, * FROM (
        SELECT 'left' AS side, * EXCLUDE (row_index, cr_gwfm_bfr, cr_gwfm_aft)
            REPLACE (event_date[:10] AS event_date, flight_dttm[:10] AS flight_dttm)
        FROM stats_left
        UNION ALL BY NAME
        SELECT 'right' AS side, * EXCLUDE (row_index, load_batch, remarks) FROM stats_right
    )
),
left_events AS (FROM events WHERE side = 'left'),
right_events AS (FROM events WHERE side = 'right'),
lost_events AS (
    FROM events e
    ANTI JOIN events o ON o.side <> e.side AND o.esn = e.esn AND o.event_date = e.event_date
),
covered_events AS (
    FROM left_events
    WHERE event_date IN (SELECT text FROM dates)
        AND event_date IN (SELECT event_date FROM right_events)
),
-- One row per event and column besides the key.
cells AS (
    SELECT *, CASE
        WHEN regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(value AS DOUBLE)) THEN try_cast(value AS DOUBLE)
        END AS number
    FROM (SELECT *, trim(split_part(engine_family, '-', 1), ' ') AS base_family FROM events)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (id, side, esn, event_date, base_family))))
),
margin_cells AS (FROM cells WHERE column_name IN ('tk_egthdm_bfr', 'tk_egthdm_aft')),
paired_cells AS (
    SELECT l.id AS left_id, r.id AS right_id, esn, event_date, column_name, l.base_family,
        l.value AS left_value, r.value AS right_value, l.number AS x, r.number AS y
    FROM cells l JOIN cells r USING (esn, event_date, column_name)
    WHERE l.side = 'left' AND r.side = 'right'
),
paired_margins AS (
    SELECT column_name AS parameter, base_family, esn, event_date, x, y FROM paired_cells
    WHERE column_name IN ('tk_egthdm_bfr', 'tk_egthdm_aft') AND x IS NOT NULL AND y IS NOT NULL
),
compared_cells AS (
    SELECT l.id AS left_id, r.id AS right_id, column_name AS parameter, esn, event_date,
        l.value AS left_value, r.value AS right_value,
        if(l.value = r.value, 'Matched', 'Not Matched') AS comparison,
        CASE WHEN l.value IS NULL THEN r.number WHEN r.value IS NULL THEN l.number
            ELSE abs(l.number - r.number) / nullif(r.number, 0) * 100 END AS difference
    FROM (FROM cells WHERE id IN (SELECT id FROM covered_events)) l
    LEFT JOIN (FROM cells WHERE side = 'right') r USING (esn, event_date, column_name)
),
winning_fixes AS (
    FROM stats_fixes
    WHERE esn IS NOT NULL AND event_date IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY esn, event_date ORDER BY issued_at DESC, fix_id DESC) = 1
),
usable_messages AS (
    SELECT DISTINCT * FROM wash_feed
    WHERE side IN ('left', 'right') AND esn IS NOT NULL AND wash_date IS NOT NULL
),
-- The non-empty lines of the delivered files; the header is record 0.
file_lines AS (
    SELECT file_id, record_no, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
        FROM (
            SELECT file_id, list_filter(
                regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'),
                lambda line: line <> '') AS lines
            FROM export_files))
),
files AS (
    SELECT f.*, coalesce(fields, []) AS header,
        f.file_id = max(f.file_id) OVER (PARTITION BY delivery_id, dataset, side) AS is_latest,
        list_filter(
            if(dataset = 'wash',
                ['esn', 'wash_date', 'wash_type', 'source_type', 'engine_family'],
                ['esn', 'event_date', 'flight_dttm', 'tk_egthdm_bfr', 'tk_egthdm_aft']),
            lambda name: NOT list_contains(coalesce(fields, []), name)) AS absent
    FROM export_files f LEFT JOIN file_lines l ON l.file_id = f.file_id AND record_no = 0
),
file_records AS (
    SELECT file_id, record_no, delivery_id, dataset, side, is_latest,
        nullif(fields[list_position(header, 'esn')], '') AS esn,
        nullif(fields[list_position(header, 'wash_date')], '') AS wash_date,
        nullif(fields[list_position(header, 'wash_type')], '') AS wash_type,
        nullif(fields[list_position(header, 'source_type')], '') AS source_type,
        nullif(fields[list_position(header, 'engine_family')], '') AS engine_family,
        nullif(fields[list_position(header, 'event_date')], '') AS event_date,
        nullif(fields[list_position(header, 'tk_egthdm_bfr')], '') AS bfr,
        nullif(fields[list_position(header, 'tk_egthdm_aft')], '') AS aft,
        len(fields) <> len(header) AS ragged
    FROM files JOIN file_lines USING (file_id)
    WHERE record_no > 0 AND absent = []
),
deliveries AS (
    SELECT delivery_id, dataset,
        count(*) FILTER (is_latest AND side IN ('left', 'right') AND absent = []) = 2 AS accepted
    FROM files GROUP BY ALL
)
