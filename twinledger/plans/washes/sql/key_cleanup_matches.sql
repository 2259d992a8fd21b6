-- Missing keys whose cleaned form the other side holds.
WITH cleaned AS (
    SELECT side, esn, wash_date,
        nullif(ltrim(regexp_replace(trim(esn, ' '), '\.0$', ''), '0'), '') AS clean_esn,
        CASE WHEN regexp_full_match(iso, '\d{4}-\d\d-\d\d') AND iso >= '0001'
            THEN try_cast(iso AS DATE) END AS clean_date
    FROM (
        SELECT DISTINCT side, esn, wash_date,
            regexp_replace(wash_date[:10], '^(\d\d)/(\d\d)/(\d{4})$', '\3-\1-\2') AS iso
        FROM washes)
)
SELECT w.*, count(*) AS missing_rows
FROM cleaned w JOIN lost_washes USING (side, esn, wash_date)
WHERE EXISTS (
    FROM cleaned o
    WHERE o.side <> w.side AND o.clean_esn = w.clean_esn AND o.clean_date = w.clean_date)
GROUP BY ALL
