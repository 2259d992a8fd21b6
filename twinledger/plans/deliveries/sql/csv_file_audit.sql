-- Each file's header, records and first fault.
SELECT *, CASE WHEN header_fields = 0 THEN 'empty'
    WHEN missing_columns IS NOT NULL THEN 'missing_columns' WHEN records = 0 THEN 'no_records'
    WHEN ragged_records > 0 THEN 'ragged' ELSE 'ok' END AS status
FROM (
    SELECT file_id, len(header)::INT AS header_fields, (header[1] = '') IS TRUE AS has_index,
        nullif(array_to_string(absent, ','), '') AS missing_columns,
        count(*) FILTER (record_no > 0) AS records,
        count(*) FILTER (len(fields) <> len(header)) AS ragged_records
    FROM files LEFT JOIN file_lines USING (file_id) GROUP BY ALL)
