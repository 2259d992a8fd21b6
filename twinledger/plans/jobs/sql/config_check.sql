-- The first fault of each configuration.
WITH known AS (
    SELECT map {
        'wash_left': (SELECT list(column_name) FROM (DESCRIBE wash_left)),
        'wash_right': (SELECT list(column_name) FROM (DESCRIBE wash_right)),
        'stats_left': (SELECT list(column_name) FROM (DESCRIBE stats_left)),
        'stats_right': (SELECT list(column_name) FROM (DESCRIBE stats_right))} AS catalog
),
offenders AS (
    SELECT config_id, j, j ->> 'module' AS module,
        list_filter(['module', 'input.left', 'input.right', 'output.output_path'],
            lambda name: (j ->> ('$.' || name)) IS NULL)[1] AS common,
        list_filter(['parameters', 'difference_calculation_parameters', 'separate_store'],
            lambda name: (j ->> name) IS NULL AND (j ->> 'module') <> 'mvp1')[1] AS special,
        list_filter([j ->> '$.input.left', j ->> '$.input.right'],
            lambda name: NOT map_contains(catalog, name))[1] AS unknown_table,
        list_filter(
            if((j ->> 'module') = 'mvp1',
                ['esn', 'wash_date', 'wash_type', 'source_type', 'engine_family'],
                ['esn', 'event_date', 'flight_dttm'] || (j ->> '$.parameters[*]')),
            lambda name: NOT (list_contains(catalog[j ->> '$.input.left'], name)
                AND list_contains(catalog[j ->> '$.input.right'], name)))[1] AS absent
    FROM (SELECT config_id, try_cast(config_json AS JSON) AS j, (FROM known) AS catalog
        FROM run_configs)
)
SELECT config_id, unnest(CASE
    WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN {verdict: 'bad_json', detail: NULL::TEXT}
    WHEN common IS NOT NULL THEN {verdict: 'missing_setting', detail: common}
    WHEN special IS NOT NULL THEN {verdict: 'missing_setting', detail: special}
    WHEN unknown_table IS NOT NULL THEN {verdict: 'unknown_table', detail: unknown_table}
    WHEN absent IS NOT NULL THEN {verdict: 'missing_column', detail: absent}
    ELSE {verdict: 'ok', detail: NULL} END),
    if(module NOT IN ('mvp1', 'mvp2'), module, NULL) AS unknown_module
FROM offenders
