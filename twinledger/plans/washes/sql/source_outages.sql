-- Islands of a source's days that lost most washes, if chance does not explain them.
WITH days AS (
    SELECT source_type, day, count(*) FILTER (NOT lost) AS n, count(*) FILTER (lost) AS k,
        2 * k > n AS is_out
    FROM (SELECT *, false AS lost FROM washes UNION ALL SELECT *, true FROM unforgiven_washes)
    WHERE side = 'left' AND esn <> '99999999' AND day IS NOT NULL
    GROUP BY source_type, day
),
islands AS (
    SELECT source_type, is_out, min(day) AS first_date, max(day) AS last_date,
        sum(n)::BIGINT AS n, sum(k)::BIGINT AS k
    FROM (
        SELECT *, row_number() OVER (PARTITION BY source_type ORDER BY day)
            - row_number() OVER (PARTITION BY source_type, is_out ORDER BY day) AS island
        FROM days)
    GROUP BY source_type, is_out, island
),
fitted AS (
    SELECT *, k * ln(greatest(k, 1) / n) + (n - k) * ln(greatest(n - k, 1) / n) AS own_likelihood
    FROM islands
),
usual AS (FROM fitted WHERE NOT is_out OR own_likelihood + n * ln(2) < ln(1e6)),
runs AS (
    SELECT *,
        (SELECT (coalesce(sum(u.k), 0) + 0.5::DOUBLE) / (coalesce(sum(u.n), 0) + 1) FROM usual u
            WHERE u.source_type IS DISTINCT FROM r.source_type) AS elsewhere,
        (SELECT [coalesce(sum(u.k), 0), coalesce(sum(u.n), 0)] FROM usual u
            WHERE u.source_type IS NOT DISTINCT FROM r.source_type
                AND u.first_date <> r.first_date) AS rest,
        (SELECT count(*) FROM washes w
            WHERE w.side = 'left' AND coalesce(w.esn, '99999999') = '99999999'
                AND w.source_type IS NOT DISTINCT FROM r.source_type
                AND w.day BETWEEN r.first_date AND r.last_date) AS unidentified_washes
    FROM fitted r WHERE is_out
)
SELECT source_type, first_date, last_date, n AS washes, k AS missing_washes, unidentified_washes,
    least((rest[1] + elsewhere) / (rest[2] + 1), 0.5) AS usual_rate,
    own_likelihood - k * ln(usual_rate) - (n - k) * ln(1 - usual_rate) AS evidence
FROM runs WHERE evidence >= ln(1e6)
