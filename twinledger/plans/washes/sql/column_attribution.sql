-- Unmatched washes per prefix of the columns, and the rise with each column.
SELECT position, column_name, left_unmatched, right_unmatched,
    unmatched - lag(unmatched, 1, 0) OVER (ORDER BY position) AS net
FROM unmatched_by_prefix
