-- Counts and extremes of the raw values of every common column.
WITH raw AS (
    SELECT 'left' AS side, 1 AS held, * EXCLUDE (row_index, cr_gwfm_bfr, cr_gwfm_aft)
    FROM stats_left
    UNION ALL BY NAME
    SELECT 'right' AS side, 1 AS held, * EXCLUDE (row_index, load_batch, remarks) FROM stats_right
    UNION ALL BY NAME
    SELECT unnest(['left', 'right']) AS side
),
raw_cells AS (
    SELECT *, CASE
        WHEN regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(value AS DOUBLE)) THEN try_cast(value AS DOUBLE)
        END AS number
    FROM raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (side, held))))
)
SELECT side, column_name, count(held) - count(value) AS nulls,
    count(*) FILTER (value = 'NULL') AS null_texts, count(DISTINCT value) AS distinct_values,
    count(number) AS numbers, min(number) AS min_number, max(number) AS max_number,
    max(length(value))::INT AS max_length
FROM raw_cells GROUP BY ALL
