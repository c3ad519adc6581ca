SELECT id, time, length, volume, coverage FROM {{traffic_response_bins}} WHERE counted
