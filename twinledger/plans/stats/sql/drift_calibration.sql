-- The least-squares line of each margin and family, and the residuals around it.
WITH fitted AS (
    SELECT *, CASE WHEN min(x) OVER whole < max(x) OVER whole
            THEN regr_slope(y, x) OVER whole END AS slope,
        avg(y) OVER whole - slope * avg(x) OVER whole AS intercept
    FROM paired_margins WINDOW whole AS (PARTITION BY parameter, base_family)
),
lines AS (
    SELECT parameter, base_family, count(*) AS pairs, max(slope) AS slope,
        max(intercept) AS intercept, sqrt(avg((y - intercept - slope * x) ** 2)) AS rms
    FROM fitted GROUP BY ALL
)
SELECT parameter, base_family, pairs, if(abs(slope) <= 1e-5, 0, slope) AS slope,
    if(abs(intercept) <= 1e-5, 0, intercept) AS intercept, if(rms <= 1e-5, 0, rms) AS rms_residual
FROM lines
