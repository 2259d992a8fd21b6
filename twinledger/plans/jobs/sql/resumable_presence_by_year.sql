-- The counts of one run over everything, split by year.
SELECT coalesce(strftime(day, '%Y'), 'undated') AS period, side,
    count(*) FILTER (stage = 'all') AS total_rows,
    count(*) FILTER (stage = 'lost') AS missing_rows,
    count(*) FILTER (stage = 'unforgiven') AS unresolved_rows
FROM (
    SELECT side, day, 'all' AS stage FROM washes
    UNION ALL SELECT side, day, 'lost' FROM lost_washes
    UNION ALL SELECT side, day, 'unforgiven' FROM unforgiven_washes)
GROUP BY ALL
