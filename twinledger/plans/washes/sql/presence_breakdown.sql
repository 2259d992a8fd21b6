-- All and missing washes rolled up by family, source and year.
SELECT (3 - bit_count(grouping(base_family, source_type, wash_year)))::INT AS level,
    base_family, source_type, wash_year,
    count(*) FILTER (NOT lost AND side = 'left') AS left_rows,
    count(*) FILTER (NOT lost AND side = 'right') AS right_rows,
    count(*) FILTER (lost AND side = 'left') AS only_left,
    count(*) FILTER (lost AND side = 'right') AS only_right
FROM (
    SELECT *, year(day)::INT AS wash_year
    FROM (SELECT *, false AS lost FROM washes UNION ALL SELECT *, true FROM lost_washes))
GROUP BY ROLLUP (base_family, source_type, wash_year)
