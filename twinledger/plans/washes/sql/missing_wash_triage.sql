-- Each missing wash with the first cause that applies to its cleaned serial and day.
WITH spellings AS (
    SELECT DISTINCT esn, wash_date,
        nullif(ltrim(regexp_replace(trim(esn, ' '), '\.0\z', ''), '0'), '') AS serial,
        regexp_replace(wash_date[:10], '^(\d\d)/(\d\d)/(\d{4})\z', '\3-\1-\2') AS text,
        CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '0001'
            THEN try_cast(text AS DATE) END AS date
    FROM washes
),
cleaned AS (
    SELECT w.*, serial, date, NOT EXISTS (
        FROM washes o WHERE o.side <> w.side AND o.esn = w.esn AND o.wash_date = w.wash_date
    ) AS lost
    FROM washes w JOIN spellings s
        ON s.esn IS NOT DISTINCT FROM w.esn AND s.wash_date IS NOT DISTINCT FROM w.wash_date
),
usable AS (SELECT DISTINCT side, serial, date, wash_type, lost FROM cleaned
    WHERE serial IS NOT NULL AND date IS NOT NULL),
unexplained AS (
    FROM usable w ANTI JOIN usable o ON o.side <> w.side AND o.serial = w.serial AND o.date = w.date
    WHERE lost
),
shifted AS (
    FROM unexplained w SEMI JOIN unexplained o ON o.side <> w.side AND o.serial = w.serial
        AND o.wash_type = w.wash_type AND abs(o.date - w.date) < 7
)
SELECT side, esn, wash_date, wash_type, source_type, engine_family, CASE
    WHEN serial IS NULL OR date IS NULL THEN 'unusable_key'
    WHEN EXISTS (FROM usable o WHERE o.side <> w.side AND o.serial = w.serial AND o.date = w.date)
        THEN 'key_format'
    WHEN EXISTS (FROM shifted s WHERE s.side = w.side AND s.serial = w.serial
        AND s.wash_type = w.wash_type AND s.date = w.date) THEN 'date_shift'
    WHEN side = 'right' AND EXISTS (FROM shifted s WHERE s.side = 'right' AND s.serial = w.serial
        AND s.wash_type = w.wash_type AND abs(s.date - w.date) < 7) THEN 'repeat_booking'
    WHEN NOT EXISTS (FROM usable o WHERE o.side <> w.side AND o.serial = w.serial)
        THEN 'unknown_engine'
    WHEN NOT EXISTS (FROM usable o WHERE o.side <> w.side AND o.date = w.date) THEN 'uncovered_day'
    ELSE 'lost' END AS cause
FROM cleaned w WHERE lost
