-- The records of all wash files that have the five columns.
SELECT file_id, record_no, side, esn, wash_date, wash_type, source_type, engine_family, ragged
FROM file_records WHERE dataset = 'wash'
