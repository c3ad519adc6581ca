-- The quarterly series of every segment and region in a table of cells.
WITH yearly AS (
    SELECT segment, region, make_date(try_cast(tid AS INT) - 1, 10, 1) AS quarter, {{finite_value value}} AS people
    FROM $argument
    WHERE table_id = '06913' AND contentscode = 'Folkemengde' AND regexp_full_match(tid, '\d{4}')
), quarterly AS (
    SELECT segment, region, make_date(try_cast(tid[:4] AS INT), try_cast(tid[6] AS INT) * 3 - 2, 1) AS quarter,
           {{finite_value value}} AS people
    FROM $argument
    WHERE table_id = '01222' AND contentscode = 'Folketallet11' AND regexp_full_match(tid, '\d{4}K[1-4]')
), spine AS (
    SELECT *, (DATE '1977-10-01' + to_months(3 * step))::DATE AS quarter
    FROM (SELECT *, unnest(range(81)) AS step
          FROM (SELECT segment, region FROM yearly UNION SELECT segment, region FROM quarterly))
), known AS (
    SELECT segment, region, quarter, step, coalesce(patch.people, yearly.people) AS level,
           CASE WHEN level IS NOT NULL THEN [step, level] END AS knot
    FROM spine
    LEFT JOIN yearly USING (segment, region, quarter)
    LEFT JOIN (SELECT * FROM quarterly WHERE quarter = DATE '1997-10-01') AS patch USING (segment, region, quarter)
), bracketed AS (
    SELECT *, last_value(knot IGNORE NULLS) OVER (PARTITION BY segment, region ORDER BY step) AS a,
           last_value(knot IGNORE NULLS) OVER (PARTITION BY segment, region ORDER BY step DESC) AS b
    FROM known
)
SELECT segment, region, quarter,
       coalesce(level, a[2] + (b[2] - a[2]) * (step - a[1]) / (b[1] - a[1]), a[2]) AS population,
       'yearly' AS source
FROM bracketed
WHERE step < 80
UNION ALL
SELECT *, 'quarterly' FROM quarterly WHERE quarter >= DATE '1997-10-01'
