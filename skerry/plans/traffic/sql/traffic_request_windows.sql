SELECT *, window_start + INTERVAL 100 HOUR AS window_end,
       strftime(window_start + INTERVAL 1 HOUR, '%Y-%m-%dT%H:00:00+01:00') AS from_text,
       strftime(window_end + INTERVAL 1 HOUR, '%Y-%m-%dT%H:00:00+01:00') AS to_text
FROM (SELECT id, point_id, unnest(range(opened, closed, INTERVAL 100 HOUR)) AS window_start
      FROM {{traffic_station_spans}})
