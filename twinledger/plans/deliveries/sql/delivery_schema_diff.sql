-- The named columns of each delivery's latest left and right file.
WITH latest AS (
    SELECT delivery_id, side, list_filter(header, lambda name: name <> '') AS names
    FROM files WHERE side IN ('left', 'right')
    QUALIFY file_id = max(file_id) OVER (PARTITION BY delivery_id, side)
)
SELECT delivery_id, column_name, min(place) FILTER (side = 'left') AS left_position,
    min(place) FILTER (side = 'right') AS right_position,
    if(count(DISTINCT side) = 2, 'both', min(side) || '_only') AS presence
FROM (
    SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS place FROM latest)
GROUP BY delivery_id, column_name
