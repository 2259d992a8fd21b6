-- Differences whose modified z-score exceeds 3.5.
WITH centred AS (
    SELECT *, x - y AS difference,
        x - y - median(x - y) OVER (PARTITION BY parameter, base_family) AS deviation
    FROM paired_margins WHERE x <> y
),
scaled AS (
    SELECT *, median(abs(deviation)) OVER (PARTITION BY parameter, base_family) AS spread
    FROM centred
)
SELECT parameter, base_family, esn, event_date, difference, 0.6745 * deviation / spread AS score
FROM scaled WHERE spread >= 1e-9 AND abs(score) > 3.5
