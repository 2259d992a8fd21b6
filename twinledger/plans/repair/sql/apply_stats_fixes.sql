-- The right margins without the fixed keys, and the winning upserts.
SELECT esn, event_date, tk_egthdm_bfr, tk_egthdm_aft, NULL::BIGINT AS fix_id
FROM stats_right ANTI JOIN winning_fixes USING (esn, event_date)
UNION ALL
SELECT esn, event_date, tk_egthdm_bfr, tk_egthdm_aft, fix_id
FROM winning_fixes WHERE change_type = 'upsert'
