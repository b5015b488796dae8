WITH usable AS (
    FROM $grid_intensity_hourly
    WHERE estimated_co2_kg IS NOT NULL AND fuel_count = 6 AND generation_mwh > 0
), changes AS (
    SELECT
        later.region,
        later.generation_mwh - earlier.generation_mwh AS x,
        later.estimated_co2_kg - earlier.estimated_co2_kg AS y
    FROM usable AS earlier
    JOIN usable AS later
        ON later.region = earlier.region AND later.hour_utc = earlier.hour_utc + INTERVAL 1 HOUR
)
SELECT
    region,
    count(*) AS pairs,
    if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS marginal_co2_kg_per_mwh,
    if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept_kg,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x) ** 2, NULL) AS r_squared
FROM changes
GROUP BY region
HAVING pairs >= 24
