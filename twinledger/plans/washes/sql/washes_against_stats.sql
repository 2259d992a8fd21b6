-- Washes of monitored engines without statistics, and wash statistics without a wash.
WITH booked AS (
    SELECT side, esn, wash_date AS event_date FROM washes
    WHERE esn <> '99999999' AND wash_date IS NOT NULL
),
measured AS (FROM events WHERE esn <> '99999999' AND event_date IS NOT NULL)
SELECT side, esn, event_date, 'no_stats' AS finding
FROM (FROM booked SEMI JOIN measured USING (side, esn))
ANTI JOIN measured USING (side, esn, event_date)
UNION
SELECT side, esn, event_date, 'no_wash'
FROM measured ANTI JOIN booked USING (side, esn, event_date) WHERE shop_visit = 'FALSE'
