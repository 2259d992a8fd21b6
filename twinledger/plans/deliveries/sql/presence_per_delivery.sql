-- The presence counts within each delivery.
WITH records AS (
    SELECT *, CASE WHEN regexp_full_match(wash_date, '\d{4}-\d\d-\d\d') AND wash_date >= '0001'
        THEN try_cast(wash_date AS DATE) END AS day
    FROM file_records WHERE dataset = 'wash' AND is_latest AND side IN ('left', 'right')
),
lost AS (
    FROM records w ANTI JOIN records o ON o.delivery_id = w.delivery_id AND o.side <> w.side
        AND o.esn = w.esn AND o.wash_date = w.wash_date
),
paired AS (
    FROM lost w SEMI JOIN lost o ON o.delivery_id = w.delivery_id AND o.side <> w.side
        AND o.esn = w.esn AND o.wash_type = w.wash_type AND abs(o.day - w.day) < 7
),
unforgiven AS (
    FROM lost w ANTI JOIN paired p ON p.delivery_id = w.delivery_id AND p.side = w.side
        AND p.esn = w.esn AND p.wash_type = w.wash_type
        AND abs(p.day - w.day) < if(w.side = 'left', 1, 7)
),
stages AS (
    SELECT delivery_id, side || '_rows' AS stage FROM records
    UNION ALL SELECT delivery_id, 'only_' || side FROM lost
    UNION ALL SELECT delivery_id, 'final_' || side FROM unforgiven
)
SELECT delivery_id, if(accepted, 'completed', 'rejected') AS status,
    if(accepted, count(*) FILTER (stage = 'left_rows'), NULL) AS left_rows,
    if(accepted, count(*) FILTER (stage = 'right_rows'), NULL) AS right_rows,
    if(accepted, count(*) FILTER (stage = 'only_left'), NULL) AS only_left,
    if(accepted, count(*) FILTER (stage = 'only_right'), NULL) AS only_right,
    if(accepted, count(*) FILTER (stage = 'final_left'), NULL) AS final_only_left,
    if(accepted, count(*) FILTER (stage = 'final_right'), NULL) AS final_only_right
FROM deliveries LEFT JOIN stages USING (delivery_id)
WHERE dataset = 'wash' GROUP BY delivery_id, accepted
