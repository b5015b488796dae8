WITH known_generation AS (FROM grid_generation WHERE ingested_at <= '2025-04-01 12:00:00'),
known_load AS (FROM facility_load WHERE ingested_at <= '2025-04-01 12:00:00'),
known_states AS (FROM facility_states WHERE observed_at <= '2025-04-01 12:00:00'),
known_register AS (WITH facility_states AS (FROM known_states) FROM $current_facilities)
FROM (
    WITH grid_generation AS (FROM known_generation),
    facility_load AS (FROM known_load),
    facilities AS (FROM known_register)
    FROM $facility_emissions_daily
)
