-- The fifty segments with the largest excess of disagreeing pairs.
WITH pairs AS (
    SELECT l.id AS left_id, r.id AS right_id, l.event_type, l.engine_family, l.source_type,
        l.customer, l.region,
        (l.tk_egthdm_bfr <> r.tk_egthdm_bfr OR l.tk_egthdm_aft <> r.tk_egthdm_aft) IS TRUE AS bad
    FROM left_events l JOIN right_events r USING (esn, event_date)
),
traits AS (
    SELECT *, list_position(
        ['event_type', 'engine_family', 'source_type', 'customer', 'region'], name) AS rank
    FROM pairs
    UNPIVOT (value FOR name IN (event_type, engine_family, source_type, customer, region))
),
segments AS (
    SELECT attribute_1, value_1, attribute_2, value_2, count(*) AS pairs,
        count(*) FILTER (bad) AS disagreeing
    FROM (
        SELECT name AS attribute_1, value AS value_1, NULL AS attribute_2, NULL AS value_2, bad
        FROM traits
        UNION ALL
        SELECT a.name, a.value, b.name, b.value, a.bad
        FROM traits a JOIN traits b USING (left_id, right_id) WHERE a.rank < b.rank)
    GROUP BY ALL
),
scored AS (
    SELECT *, disagreeing::HUGEINT * (SELECT count(*) FROM pairs)
        - pairs::HUGEINT * (SELECT count(*) FROM pairs WHERE bad) AS scaled
    FROM segments
)
SELECT (row_number() OVER (ORDER BY scaled DESC,
        attribute_1, value_1, attribute_2 NULLS FIRST, value_2))::INT AS place,
    * EXCLUDE scaled, scaled / (SELECT count(*) FROM pairs) AS excess
FROM scored WHERE scaled > 0 QUALIFY place <= 50
