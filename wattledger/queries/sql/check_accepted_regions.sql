SELECT facility_id, region
FROM $stage_facilities ANTI JOIN grid_regions USING (region)
WHERE region IS NOT NULL
