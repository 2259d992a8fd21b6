-- Moments of the differences and quantiles of their percentages.
SELECT parameter, base_family, count(*) AS pairs, avg(x - y) AS mean_difference,
    sqrt(avg((x - y) * (x - y))) AS rms_difference, quantile_cont(share, 0.5) AS median_percent,
    quantile_cont(share, 0.95) AS p95_percent, max(share) AS max_percent
FROM (SELECT *, abs(x - y) / abs(nullif(y, 0)) * 100 AS share FROM paired_margins)
GROUP BY ALL
