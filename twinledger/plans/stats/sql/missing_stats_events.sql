-- Events whose serial and date the other side lacks.
SELECT side, esn, event_date, event_type, org_key_column, tk_egthdm_bfr, tk_egthdm_aft, flight_dttm
FROM lost_events
