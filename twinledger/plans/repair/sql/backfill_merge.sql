-- The right washes and the unforgiven left washes that have a usable key.
SELECT *, 'right' AS origin FROM wash_right
UNION ALL
SELECT DISTINCT esn, wash_date, wash_type, source_type, base_family, 'backfill'
FROM unforgiven_washes
WHERE side = 'left' AND esn IS NOT NULL AND wash_type IS NOT NULL AND day IS NOT NULL
