SELECT value, qualitycontrolled, component, id, timezone('UTC', time) AS time FROM air_hours
UNION ALL
SELECT value, qualitycontrolled, component, id, time FROM {{air_payload_readings}} ANTI JOIN air_hours USING (id, year)
