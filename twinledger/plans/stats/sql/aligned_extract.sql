-- Both extracts with each row's rank in key order.
SELECT side,
    rank() OVER (PARTITION BY side ORDER BY esn NULLS FIRST, event_date NULLS FIRST) AS sort_rank,
    esn, event_date, event_type, org_key_column, tk_egthdm_bfr, tk_egthdm_aft, flight_dttm
FROM events
