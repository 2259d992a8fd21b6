-- Opening messages whose deadline passed without an answer from the other side.
WITH openings AS (
    SELECT *, sent_at + INTERVAL 168 HOUR AS deadline FROM usable_messages
    QUALIFY row_number() OVER (PARTITION BY esn, wash_date ORDER BY sent_at, message_id) = 1
)
SELECT o.esn, o.wash_date, o.message_id, o.side, count(a.side) > 0 AS confirmed_late
FROM openings o
LEFT JOIN usable_messages a ON a.esn = o.esn AND a.wash_date = o.wash_date AND a.side <> o.side
WHERE deadline <= (SELECT max(sent_at) FROM wash_feed)
GROUP BY ALL HAVING count(*) FILTER (a.sent_at < deadline) = 0
