-- Each event's unambiguous right number, or else its unambiguous left number.
WITH offers AS (
    SELECT esn, day, column_name, count(DISTINCT number) > 1 AS conflict,
        CASE WHEN count(DISTINCT number) FILTER (side = 'right') = 1 THEN 'right'
            WHEN count(DISTINCT number) FILTER (side = 'left') = 1 THEN 'left' END AS origin,
        CASE origin WHEN 'right' THEN max(number) FILTER (side = 'right')
            WHEN 'left' THEN max(number) FILTER (side = 'left') END AS chosen
    FROM margin_cells JOIN dates ON text = event_date
    WHERE esn IS NOT NULL GROUP BY esn, day, column_name
)
SELECT esn, day AS event_date, b.chosen AS tk_egthdm_bfr, b.origin AS bfr_origin,
    a.chosen AS tk_egthdm_aft, a.origin AS aft_origin, b.conflict OR a.conflict AS conflict
FROM offers b JOIN offers a USING (esn, day)
WHERE b.column_name = 'tk_egthdm_bfr' AND a.column_name = 'tk_egthdm_aft'
