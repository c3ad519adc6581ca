SELECT id, time, volume, coverage FROM {{traffic_response_hours}} WHERE counted
