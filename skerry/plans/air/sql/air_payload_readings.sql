SELECT id, year, component, time, value, qualitycontrolled FROM {{air_response_readings}} WHERE counted
