-- Pairs by the list of their differing columns.
WITH places AS (SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE stats_left)),
signed AS (
    SELECT left_id, right_id, esn,
        coalesce(string_agg(column_name, ',' ORDER BY place)
            FILTER (left_value IS DISTINCT FROM right_value), '') AS signature,
        count(*) FILTER (left_value IS DISTINCT FROM right_value) AS differing
    FROM paired_cells JOIN places USING (column_name) GROUP BY ALL
)
SELECT signature, differing::INT AS column_count, count(*) AS pairs, count(DISTINCT esn) AS engines
FROM signed GROUP BY ALL
