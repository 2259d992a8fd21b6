-- Missing right washes, and whether any left wash is near.
SELECT esn, wash_date, wash_type, source_type, engine_family, EXISTS (
    FROM (SELECT DISTINCT esn, wash_type, day FROM washes WHERE side = 'left') l
    WHERE l.esn = w.esn AND l.wash_type = w.wash_type AND abs(l.day - w.day) < 7) AS maybe_shifted
FROM lost_washes w WHERE side = 'right'
