-- Distinct messages per wash and side.
SELECT esn, wash_date, count(*) FILTER (side = 'left') AS left_messages,
    count(*) FILTER (side = 'right') AS right_messages,
    if(count(DISTINCT side) = 2, 'matched', 'only_' || min(side)) AS status,
    first(side ORDER BY sent_at, message_id) AS first_side
FROM usable_messages GROUP BY esn, wash_date
