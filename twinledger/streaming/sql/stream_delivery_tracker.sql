-- The latest file of each side and its records.
WITH counted AS (
    SELECT file_id, delivery_id, side, count(*) FILTER (record_no > 0) AS records
    FROM export_files LEFT JOIN file_lines USING (file_id)
    WHERE side IN ('left', 'right') GROUP BY ALL
)
SELECT delivery_id, count(*) AS files, max(file_id) FILTER (side = 'left') AS left_file_id,
    max(file_id) FILTER (side = 'right') AS right_file_id,
    arg_max(records, file_id) FILTER (side = 'left') AS left_records,
    arg_max(records, file_id) FILTER (side = 'right') AS right_records,
    CASE WHEN count(DISTINCT side) < 2 THEN 'waiting'
        WHEN left_records = right_records THEN 'balanced' ELSE 'unbalanced' END AS status
FROM counted GROUP BY delivery_id
