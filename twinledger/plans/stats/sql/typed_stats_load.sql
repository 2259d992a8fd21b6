-- Typed keys and margins, and the columns that failed to convert.
WITH texts AS (
    SELECT side, nullif(nullif(trim(COLUMNS(* EXCLUDE side), ' '), ''), 'NULL') AS "\0" FROM (
        SELECT 'left' AS side, esn AS s, event_date AS d, flight_dttm AS f, tk_egthdm_bfr AS b,
            tk_egthdm_aft AS a
        FROM stats_left
        UNION ALL
        SELECT 'right', esn, event_date, flight_dttm, tk_egthdm_bfr, tk_egthdm_aft FROM stats_right)
),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(s, '\d{1,18}') THEN try_cast(s AS BIGINT) END AS esn,
        CASE WHEN regexp_matches(d, '^\d{4}-\d\d-\d\d') AND d >= '0001'
            THEN try_cast(d[:10] AS DATE) END AS event_date,
        CASE WHEN regexp_matches(f, '^\d{4}-\d\d-\d\d') AND f >= '0001'
            THEN try_cast(f[:10] AS DATE) END AS flight_dttm,
        CASE WHEN regexp_full_match(b, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(b AS DOUBLE)) THEN try_cast(b AS DOUBLE) END AS tk_egthdm_bfr,
        CASE WHEN regexp_full_match(a, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(a AS DOUBLE)) THEN try_cast(a AS DOUBLE) END AS tk_egthdm_aft
    FROM texts
)
SELECT * EXCLUDE (s, d, f, b, a), nullif(concat_ws(',',
    if(esn IS NULL, 'esn', NULL), if(event_date IS NULL, 'event_date', NULL),
    if(f IS NOT NULL AND flight_dttm IS NULL, 'flight_dttm', NULL),
    if(b IS NOT NULL AND tk_egthdm_bfr IS NULL, 'tk_egthdm_bfr', NULL),
    if(a IS NOT NULL AND tk_egthdm_aft IS NULL, 'tk_egthdm_aft', NULL)), '') AS faulty_columns
FROM typed
