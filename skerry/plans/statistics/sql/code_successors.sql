WITH RECURSIVE moves AS (
    SELECT *, dense_rank() OVER (ORDER BY date) AS step FROM {{change_log_typed}} WHERE date <= DATE '2020-01-01'
), walk (munid, successor, step) AS (
    SELECT munid_from, munid_from, 0 FROM moves
    UNION
    SELECT munid, coalesce(munid_to, successor), walk.step + 1
    FROM walk LEFT JOIN moves ON moves.step = walk.step + 1 AND munid_from = successor
    WHERE walk.step < (SELECT max(step) FROM moves)
)
SELECT munid, successor, count(*) OVER (PARTITION BY munid) AS branches,
       successor = coalesce(munid_forward, munid) AS chosen
FROM walk LEFT JOIN {{code_crosswalk}} USING (munid)
WHERE step = (SELECT max(step) FROM moves)
