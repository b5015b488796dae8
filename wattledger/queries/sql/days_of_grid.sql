WITH days AS (
    SELECT
        region,
        hour_utc::DATE AS date_utc,
        count(*) AS observed_hours,
        sum(generation_mwh) AS mwh,
        sum(estimated_co2_kg) AS kg
    FROM grid
    GROUP BY ALL
)
SELECT
    * RENAME (mwh AS generation_mwh, kg AS estimated_co2_kg),
    if(mwh <> 0, kg / mwh, NULL) AS generation_weighted_co2_kg_per_mwh
FROM days
