-- Keys that reached the two sides on different days, or only one of them.
WITH arrivals AS (
    SELECT esn, wash_date, coalesce(min(day) FILTER (side = 'left'), DATE 'infinity') AS l,
        coalesce(min(day) FILTER (side = 'right'), DATE 'infinity') AS r
    FROM (
        SELECT side, esn, wash_date, DATE '-infinity' AS day FROM washes
        UNION ALL
        SELECT side, esn, wash_date, make_timestamp(epoch_us(sent_at))::DATE FROM usable_messages)
    WHERE esn IS NOT NULL AND wash_date IS NOT NULL GROUP BY ALL
)
SELECT esn, wash_date, if(l < r, 'left', 'right') AS side,
    nullif(least(l, r), DATE '-infinity') AS opened_on,
    nullif(greatest(l, r), DATE 'infinity') AS closed_on,
    if(closed_on IS NULL, 'open', 'closed') AS status
FROM arrivals WHERE l <> r
