-- The hundred largest percent differences of each margin.
SELECT parameter, (row_number() OVER (
        PARTITION BY parameter ORDER BY abs(difference) DESC, esn, event_date, x, y))::INT AS place,
    esn, event_date, x AS left_value, y AS right_value, difference
FROM (
    SELECT DISTINCT parameter, esn, event_date, x, y, abs(x - y) / y * 100 AS difference
    FROM paired_margins WHERE y <> 0 AND x <> y)
QUALIFY place <= 100
