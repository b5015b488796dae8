SELECT
    reading_id,
    upper(regexp_replace(region, '\A\p{Zs}+|\p{Zs}+\z', '', 'g')) AS region,
    hour_utc,
    lower(regexp_replace(fuel_type, '\A\p{Zs}+|\p{Zs}+\z', '', 'g')) AS fuel_type,
    generation_mwh,
    ingested_at
FROM grid_generation
