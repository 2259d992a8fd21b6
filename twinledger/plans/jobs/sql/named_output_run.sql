-- The records of each named output of both jobs.
SELECT job, setting, 'q1 ' || setting || '.csv' AS output_name, records FROM (
    SELECT 'presence' AS job, 'only_left' AS setting, count(*) AS records
    FROM lost_washes WHERE side = 'left'
    UNION ALL SELECT 'presence', 'only_right', count(*) FROM lost_washes WHERE side = 'right'
    UNION ALL SELECT 'presence', 'final_only_left', count(*)
    FROM unforgiven_washes WHERE side = 'left'
    UNION ALL SELECT 'presence', 'final_only_right', count(*)
    FROM unforgiven_washes WHERE side = 'right'
    UNION ALL SELECT 'value', 'only_left', count(*) FROM lost_events WHERE side = 'left'
    UNION ALL SELECT 'value', 'only_right', count(*) FROM lost_events WHERE side = 'right'
    UNION ALL SELECT 'value', 'compared', count(*)
    FROM covered_events LEFT JOIN right_events USING (esn, event_date)
    UNION ALL SELECT 'value', 'date_gaps', count(*)
    FROM (FROM lost_events WHERE side = 'left') l
    FULL JOIN (FROM lost_events WHERE side = 'right') r USING (esn)
)
