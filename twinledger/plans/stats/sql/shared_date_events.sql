-- Events on the days that the other side covers.
SELECT side, esn, event_date, event_type, org_key_column, tk_egthdm_bfr, tk_egthdm_aft, flight_dttm
FROM (
    FROM covered_events
    UNION ALL
    FROM right_events
    WHERE event_date[:10] IN (SELECT event_date FROM left_events JOIN dates ON text = event_date))
