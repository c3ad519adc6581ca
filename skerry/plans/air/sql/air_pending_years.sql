SELECT *, make_date(year, 1, 1) AS from_date, make_date(year, 12, 31) AS to_date
FROM (
    SELECT id, name AS station,
           unnest(generate_series(year({{readable_instant firsttime}}),
               year({{readable_instant lasttime}})))::INT AS year
    FROM stations
    WHERE network = 'air'
)
ANTI JOIN air_hours USING (id, year)
