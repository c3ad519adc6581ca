SELECT seq, try_cast(old_code AS INT) AS munid_from, try_cast(new_code AS INT) AS munid_to,
       try_cast(change_occurred AS DATE) AS date
FROM code_changes
WHERE regexp_full_match(old_code || ' ' || new_code || ' ' || change_occurred, '\d+ \d+ \d{4}-\d\d-\d\d')
  AND date >= DATE '1986-01-01'
