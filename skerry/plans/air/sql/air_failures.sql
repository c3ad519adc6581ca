SELECT id AS station_id, year FROM {{air_responses}}
EXCEPT
SELECT id, year FROM {{air_payload_readings}}
EXCEPT
SELECT id, year FROM air_hours
