WITH cells AS (
    UNPIVOT ({{completed_bookings}})
    ON hour_of_day, day_of_week, month, is_peak_hour, is_weekend, base_price
    INTO NAME feature VALUE x
),
measured AS (
    SELECT feature, corr(x, surge_multiplier) AS correlation
    FROM cells
    WHERE surge_multiplier IS NOT NULL
    GROUP BY feature
    HAVING min(x) < max(x) AND min(surge_multiplier) < max(surge_multiplier)
)
SELECT feature, correlation, row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature)::INT AS position
FROM (SELECT unnest(['hour_of_day', 'day_of_week', 'month', 'is_peak_hour', 'is_weekend', 'base_price']) AS feature)
LEFT JOIN measured USING (feature)
