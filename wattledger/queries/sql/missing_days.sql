WITH readings AS $expected_asset_readings
SELECT kind, asset, DATE '2025-03-24' + day_no::INTEGER AS date_utc
FROM (SELECT DISTINCT kind, asset FROM readings), range(14) AS period (day_no)
EXCEPT
SELECT kind, asset, hour_utc::DATE FROM readings
