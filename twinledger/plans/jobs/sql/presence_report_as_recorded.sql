-- The summary of the presence job with accumulating nets and an unlimited second pass.
WITH reported AS (
    FROM unmatched_by_prefix
    QUALIFY unmatched
        <> coalesce(lag(unmatched) OVER (ORDER BY position), (SELECT count(*) FROM washes))
),
nets AS (
    SELECT *, unmatched
        - (SELECT coalesce(sum(unmatched), 0) FROM reported e WHERE e.position < r.position) AS net
    FROM reported r
),
lines(place, category, column_name, total) AS (
    SELECT 1, 'left_rows', NULL::TEXT, count(*) FROM wash_left
    UNION ALL SELECT 2, 'right_rows', NULL, count(*) FROM wash_right
    UNION ALL SELECT 3, 'only_left', NULL, count(*) FROM lost_washes WHERE side = 'left'
    UNION ALL SELECT 4, 'only_right', NULL, count(*) FROM lost_washes WHERE side = 'right'
    UNION ALL SELECT 5, 'total_mismatching', NULL, coalesce(sum(net), 0) FROM nets
    UNION ALL SELECT 10 + position, 'column_mismatch', upper(column_name), net FROM nets
    UNION ALL SELECT 20, 'near_date_pairs', NULL, count(*) FROM near_wash_pairs
    UNION ALL SELECT 21, 'final_only_left', NULL, count(*)
        FROM unforgiven_washes WHERE side = 'left'
    UNION ALL SELECT 22, 'final_only_right', NULL, count(*) FROM lost_washes
        WHERE side = 'right' AND (esn IS NULL OR wash_date IS NULL OR wash_type IS NULL)
)
SELECT (row_number() OVER (ORDER BY place))::INT AS position, category, column_name,
    total::BIGINT AS total
FROM lines
