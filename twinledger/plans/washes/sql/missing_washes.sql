-- Washes whose serial and date the other side lacks.
SELECT * EXCLUDE (day, base_family) FROM lost_washes
