WITH ranked AS (
    SELECT region, date_utc, facility_id, estimated_production_proxy_co2_kg AS co2_kg
    FROM $facility_emissions_daily
    WHERE co2_kg IS NOT NULL
)
SELECT
    region,
    date_utc,
    (row_number() OVER (peers ORDER BY co2_kg DESC, facility_id))::INTEGER AS co2_rank,
    facility_id,
    co2_kg,
    co2_kg / nullif(sum(co2_kg) OVER peers, 0) AS share_of_region
FROM ranked
WINDOW peers AS (PARTITION BY region, date_utc)
QUALIFY co2_rank <= 5
