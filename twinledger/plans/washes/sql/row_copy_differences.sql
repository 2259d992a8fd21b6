-- Whole rows that the sides hold a different number of times.
SELECT *, left_copies - right_copies AS surplus FROM (
    SELECT esn, wash_date, wash_type, source_type, engine_family,
        count(*) FILTER (side = 'left') AS left_copies,
        count(*) FILTER (side = 'right') AS right_copies
    FROM comparable_washes GROUP BY ALL)
WHERE left_copies <> right_copies
