-- The summary of the value job.
WITH flags(position, category, comparison, parameter) AS (
    VALUES (6, 'not_matched', 'Not Matched', 'tk_egthdm_bfr'),
        (7, 'matched', 'Matched', 'tk_egthdm_bfr'),
        (8, 'not_matched', 'Not Matched', 'tk_egthdm_aft'),
        (9, 'matched', 'Matched', 'tk_egthdm_aft')
)
SELECT 1 AS position, 'left_rows' AS category, NULL::TEXT AS column_name, count(*) AS total
FROM stats_left
UNION ALL SELECT 2, 'right_rows', NULL, count(*) FROM stats_right
UNION ALL SELECT 3, 'left_on_shared_dates', NULL, count(*) FROM covered_events
UNION ALL SELECT 4, 'only_left', NULL, count(*) FROM lost_events WHERE side = 'left'
UNION ALL SELECT 5, 'only_right', NULL, count(*) FROM lost_events WHERE side = 'right'
UNION ALL SELECT position, category, upper(parameter), count(left_id)
FROM flags LEFT JOIN compared_cells USING (parameter, comparison) GROUP BY ALL
