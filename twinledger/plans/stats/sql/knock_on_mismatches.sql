-- The disagreeing derived margins of events held once by each side, and where each comes from.
WITH once AS (FROM events QUALIFY count(*) OVER (PARTITION BY side, esn, event_date) = 1),
compared AS MATERIALIZED (
    SELECT esn, event_date, column_name, replace(column_name, 'tk_egthdm_', '') AS name, x, y,
        left_value AS left_text, right_value AS right_text, x IS DISTINCT FROM y AS differs
    FROM paired_cells
    WHERE left_id IN (SELECT id FROM once) AND right_id IN (SELECT id FROM once)
),
inputs(name, input) AS (
    VALUES ('prev', 'aft'), ('next', 'bfr'), ('rec', 'bfr'), ('rec', 'aft'), ('delta_prev', 'bfr'),
        ('delta_prev', 'prev'), ('delta_next', 'aft'), ('delta_next', 'next')
)
SELECT m.esn, m.event_date, m.column_name, m.x AS left_value, m.y AS right_value, CASE
    WHEN bool_or(d.left_text IS DISTINCT FROM d.right_text) THEN 'other_neighbour'
    WHEN count(s.name) = 0 THEN 'untraceable'
    WHEN bool_or(s.differs) THEN 'inherited' ELSE 'own' END AS cause
FROM compared m JOIN inputs i ON i.name = m.name
LEFT JOIN compared d
    ON d.esn = m.esn AND d.event_date = m.event_date AND d.name = 'event_date_' || m.name
LEFT JOIN compared s ON s.esn = m.esn AND s.name = i.input
    AND s.event_date = if(d.name IS NULL, m.event_date, d.left_text)
WHERE m.differs
GROUP BY m.esn, m.event_date, m.column_name, m.x, m.y
