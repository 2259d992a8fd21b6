-- Missing left washes by source and by the shift to the nearest missing right wash.
WITH shifts AS (
    SELECT source_type, (
        SELECT r.day - w.day FROM lost_days r
        WHERE r.side = 'right' AND r.esn = w.esn AND r.wash_type = w.wash_type
            AND abs(r.day - w.day) <= 31
        ORDER BY abs(r.day - w.day), r.day DESC LIMIT 1)::INT AS shift_days
    FROM (
        SELECT DISTINCT esn, wash_type, day, source_type FROM lost_washes
        WHERE side = 'left' AND esn IS NOT NULL AND wash_type IS NOT NULL AND day IS NOT NULL) w
)
SELECT source_type, shift_days, count(*) AS washes,
    count(*) / sum(count(*)) OVER (PARTITION BY source_type) AS share
FROM shifts GROUP BY source_type, shift_days
