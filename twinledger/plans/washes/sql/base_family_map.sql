-- Left family names with their base and the right rows that use either spelling.
SELECT *,
    (SELECT count(*) FROM wash_right r WHERE r.engine_family = f.engine_family) AS right_rows_raw,
    (SELECT count(*) FROM wash_right r WHERE r.engine_family = f.base_family) AS right_rows_base
FROM (
    SELECT engine_family, base_family, count(*) AS left_rows
    FROM washes WHERE side = 'left' GROUP BY ALL) f
