-- The summary of the presence job.
WITH rises AS (
    SELECT *, unmatched - lag(unmatched, 1, 0) OVER (ORDER BY position) AS net
    FROM unmatched_by_prefix
),
lines(place, category, column_name, total) AS (
    SELECT 1, 'left_rows', NULL::TEXT, count(*) FROM wash_left
    UNION ALL SELECT 2, 'right_rows', NULL, count(*) FROM wash_right
    UNION ALL SELECT 3, 'only_left', NULL, count(*) FROM lost_washes WHERE side = 'left'
    UNION ALL SELECT 4, 'only_right', NULL, count(*) FROM lost_washes WHERE side = 'right'
    UNION ALL SELECT 5, 'total_mismatching', NULL, unmatched FROM rises WHERE position = 5
    UNION ALL SELECT 10 + position, 'column_mismatch', upper(column_name), net
        FROM rises WHERE net > 0
    UNION ALL SELECT 20, 'near_date_pairs', NULL, count(*) FROM near_wash_pairs
    UNION ALL SELECT 21, 'final_only_left', NULL, count(*)
        FROM unforgiven_washes WHERE side = 'left'
    UNION ALL SELECT 22, 'final_only_right', NULL, count(*)
        FROM unforgiven_washes WHERE side = 'right'
)
SELECT (row_number() OVER (ORDER BY place))::INT AS position, category, column_name, total
FROM lines
