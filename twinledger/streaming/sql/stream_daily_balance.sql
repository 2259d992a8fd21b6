-- Distinct messages per UTC day and source.
SELECT sent_day, source_type, count(*) FILTER (side = 'left') AS left_messages,
    count(*) FILTER (side = 'right') AS right_messages,
    left_messages - right_messages AS imbalance, count(*) FILTER (sent_day - day >= 7) AS backdated
FROM (SELECT DISTINCT *, make_timestamp(epoch_us(sent_at))::DATE AS sent_day FROM wash_feed)
LEFT JOIN dates ON text = wash_date
WHERE side IN ('left', 'right') GROUP BY sent_day, source_type
