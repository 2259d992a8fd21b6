-- Unmatched washes with the column after their longest shared prefix.
SELECT side, esn, wash_date, wash_type, source_type, raw_family AS engine_family,
    column_name AS breaking_column
FROM matched_depths JOIN wash_columns ON position = depth + 1
