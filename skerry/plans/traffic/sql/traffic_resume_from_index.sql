SELECT row_number() OVER (ORDER BY id) - 1 AS list_index, id, point_id,
       len(range(opened, closed, INTERVAL 100 HOUR)) AS windows
FROM {{traffic_station_spans}}
QUALIFY list_index >= 2
