WITH mix AS (
    SELECT
        region,
        hour(hour_utc)::INTEGER AS hour_of_day,
        fuel_type,
        count(generation_mwh) AS readings,
        sum(generation_mwh) AS generation_mwh
    FROM $latest_generation
    WHERE region IS NOT NULL AND hour_utc IS NOT NULL
    GROUP BY ALL
)
SELECT *, generation_mwh / nullif(sum(generation_mwh) OVER all_fuels, 0) AS share
FROM mix
WINDOW all_fuels AS (PARTITION BY region, hour_of_day)
