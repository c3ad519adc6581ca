WITH RECURSIVE changes AS {{change_log_edited}}, forward_moves AS (
    SELECT dense_rank() OVER (ORDER BY date) AS step, munid_from AS source, arg_max(munid_to, seq) AS target
    FROM changes WHERE date <= DATE '2020-01-01' GROUP BY date, munid_from
), backward_moves AS (
    SELECT dense_rank() OVER (ORDER BY date DESC) AS step, munid_to AS source, arg_max(munid_from, seq) AS target
    FROM changes WHERE date > DATE '2020-01-01' GROUP BY date, munid_to
), ahead (munid, code, step) AS (
    SELECT DISTINCT munid, munid, 0 FROM (SELECT unnest([munid_from, munid_to]) AS munid FROM changes)
    UNION ALL
    SELECT munid, coalesce(target, code), ahead.step + 1
    FROM ahead LEFT JOIN forward_moves AS moves ON moves.step = ahead.step + 1 AND source = code
    WHERE ahead.step < (SELECT max(step) FROM forward_moves)
), back (munid, munid_forward, code, step) AS (
    SELECT munid, arg_max(code, step), arg_max(code, step), 0 FROM ahead GROUP BY munid
    UNION ALL
    SELECT munid, munid_forward, coalesce(target, code), back.step + 1
    FROM back LEFT JOIN backward_moves AS moves ON moves.step = back.step + 1 AND source = code
    WHERE back.step < (SELECT max(step) FROM backward_moves)
)
SELECT munid, munid_forward, arg_max(code, step) AS munid2020 FROM back GROUP BY ALL
