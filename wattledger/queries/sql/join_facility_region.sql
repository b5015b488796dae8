SELECT reading.*, region
FROM $latest_load AS reading
LEFT JOIN $stage_facilities USING (facility_id)
