-- The grid fact of `factored`: current readings with their factors.
WITH hours AS (
    SELECT
        region,
        hour_utc,
        bool_and(fuel_listed) AS all_listed,
        sum(generation_mwh) AS mwh,
        sum(generation_mwh * co2_kg_per_mwh) AS kg,
        sum(if(is_carbon_free, generation_mwh, 0)) AS free_mwh,
        count(*) AS fuels,
        max(ingested_at) AS last_arrival
    FROM factored
    GROUP BY ALL
)
SELECT
    md5(coalesce(region, '<null>') || '-' || coalesce(hour_utc::VARCHAR, '<null>')) AS grid_hour_id,
    region,
    hour_utc,
    mwh AS generation_mwh,
    if(all_listed, kg, NULL) AS estimated_co2_kg,
    if(all_listed, free_mwh, NULL) AS carbon_free_generation_mwh,
    if(all_listed AND mwh <> 0, kg / mwh, NULL) AS production_co2_kg_per_mwh,
    if(all_listed AND mwh <> 0, free_mwh / mwh, NULL) AS carbon_free_share,
    fuels AS fuel_count,
    last_arrival AS ingested_at
FROM hours
