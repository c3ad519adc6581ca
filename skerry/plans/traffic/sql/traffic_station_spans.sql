SELECT id, point_id, {{readable_instant firsttime}} AS opened,
       coalesce({{readable_instant lasttime}}, TIMESTAMP '2024-04-15') AS closed
FROM stations
WHERE network = 'traffic' AND opened IS NOT NULL
