-- Each customer's rows by whether they have a partner and whether one agrees in both margins.
WITH judged AS (
    SELECT customer, side = 'left' AS on_left,
        EXISTS (FROM events o
            WHERE o.side <> e.side AND o.esn = e.esn AND o.event_date = e.event_date) AS found,
        EXISTS (FROM events o
            WHERE o.side <> e.side AND o.esn = e.esn AND o.event_date = e.event_date
                AND o.tk_egthdm_bfr = e.tk_egthdm_bfr
                AND o.tk_egthdm_aft = e.tk_egthdm_aft) AS agrees
    FROM events e
),
cards AS (
    SELECT customer, count(*) FILTER (on_left) AS left_rows,
        count(*) FILTER (NOT on_left) AS right_rows,
        count(*) FILTER (on_left AND NOT found) AS only_left,
        count(*) FILTER (NOT on_left AND NOT found) AS only_right,
        count(*) FILTER (on_left AND agrees) AS agreeing,
        count(*) FILTER (on_left AND found AND NOT agrees) AS differing,
        agreeing / nullif(left_rows + only_right, 0) AS agreement
    FROM judged GROUP BY customer
)
SELECT *, CASE WHEN agreement IS NOT NULL
    THEN rank() OVER (ORDER BY agreement DESC NULLS LAST) END::INT AS place
FROM cards
