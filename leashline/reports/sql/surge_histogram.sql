WITH surges AS (SELECT surge_multiplier AS surge FROM ({{completed_bookings}}) WHERE surge_multiplier IS NOT NULL),
bounds AS (
    SELECT if(min(surge) = max(surge), 0.5, 0) AS margin, min(surge) - margin AS lo, max(surge) + margin AS hi,
           avg(surge) AS mean_surge
    FROM surges
    HAVING count(*) > 0
),
bins AS (
    SELECT bin::INT AS bin, lo + bin * ((hi - lo) / 30) AS lower_edge,
           if(bin = 29, hi, lo + (bin + 1) * ((hi - lo) / 30)) AS upper_edge, mean_surge
    FROM (SELECT *, unnest(range(30)) AS bin FROM bounds)
)
SELECT bin, lower_edge, upper_edge,
       (SELECT count(*) FROM surges WHERE surge >= lower_edge AND (surge < upper_edge OR bin = 29)) AS bookings,
       mean_surge
FROM bins
