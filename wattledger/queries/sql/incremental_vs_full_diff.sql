WITH pairs AS (
    SELECT
        coalesce(kept.region, rebuilt.region) AS region,
        coalesce(kept.hour_utc, rebuilt.hour_utc) AS hour_utc,
        CASE
            WHEN rebuilt.fuel_count IS NULL THEN 'only_incremental'
            WHEN kept.fuel_count IS NULL THEN 'only_full'
            ELSE 'changed'
        END AS difference,
        [
            (
                'carbon_free_generation_mwh',
                kept.carbon_free_generation_mwh, rebuilt.carbon_free_generation_mwh
            ),
            ('carbon_free_share', kept.carbon_free_share, rebuilt.carbon_free_share),
            ('estimated_co2_kg', kept.estimated_co2_kg, rebuilt.estimated_co2_kg),
            ('fuel_count', kept.fuel_count, rebuilt.fuel_count),
            ('generation_mwh', kept.generation_mwh, rebuilt.generation_mwh),
            ('ingested_at', 0, (kept.ingested_at IS DISTINCT FROM rebuilt.ingested_at)::INTEGER),
            (
                'production_co2_kg_per_mwh',
                kept.production_co2_kg_per_mwh, rebuilt.production_co2_kg_per_mwh
            )
        ] AS cells,
        kept.estimated_co2_kg AS incremental_co2_kg,
        rebuilt.estimated_co2_kg AS full_co2_kg
    FROM $grid_incremental_refresh AS kept
    FULL JOIN $grid_after_landing AS rebuilt USING (grid_hour_id)
)
SELECT
    region,
    hour_utc,
    difference,
    if(
        difference = 'changed',
        array_to_string(
            [
                c[1] FOR c IN cells IF coalesce(
                    abs(c[2] - c[3]) > greatest(1e-9, 1e-12 * abs(c[2]), 1e-12 * abs(c[3])),
                    c[2] IS DISTINCT FROM c[3]
                )
            ],
            ','
        ),
        NULL
    ) AS changed_columns,
    incremental_co2_kg,
    full_co2_kg
FROM pairs
WHERE difference <> 'changed' OR changed_columns <> ''
