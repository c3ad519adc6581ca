SELECT payload_id, id, year, component, time, value, qualitycontrolled FROM {{air_response_readings}}
