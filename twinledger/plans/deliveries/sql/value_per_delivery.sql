-- The value counts within each delivery.
WITH records AS (
    SELECT * REPLACE (if(side = 'left', event_date[:10], event_date) AS event_date)
    FROM file_records WHERE dataset = 'stats' AND is_latest AND side IN ('left', 'right')
),
covered AS (
    FROM records l SEMI JOIN records r
        ON r.delivery_id = l.delivery_id AND r.side = 'right' AND r.event_date = l.event_date
    WHERE side = 'left' AND regexp_full_match(event_date, '\d{4}-\d\d-\d\d')
        AND try_cast(event_date AS DATE) >= DATE '0001-01-01'
),
stages AS (
    SELECT delivery_id, 'compared' AS stage, l.bfr = r.bfr AS same_bfr, l.aft = r.aft AS same_aft
    FROM covered l
    LEFT JOIN (FROM records WHERE side = 'right') r USING (delivery_id, esn, event_date)
    UNION ALL
    SELECT delivery_id, 'only_' || side, NULL, NULL
    FROM records e ANTI JOIN records o ON o.delivery_id = e.delivery_id AND o.side <> e.side
        AND o.esn = e.esn AND o.event_date = e.event_date
)
SELECT delivery_id, if(accepted, 'completed', 'rejected') AS status,
    if(accepted, count(*) FILTER (stage = 'only_left'), NULL) AS only_left,
    if(accepted, count(*) FILTER (stage = 'only_right'), NULL) AS only_right,
    if(accepted, count(*) FILTER (stage = 'compared'), NULL) AS compared_rows,
    if(accepted, count(*) FILTER (same_bfr), NULL) AS bfr_matched,
    if(accepted, count(*) FILTER (same_aft), NULL) AS aft_matched
FROM deliveries LEFT JOIN stages USING (delivery_id)
WHERE dataset = 'stats' GROUP BY delivery_id, accepted
