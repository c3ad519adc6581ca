SELECT * FROM {{change_log_typed}}
WHERE [munid_from, munid_to] NOT IN (
    [114, 128], [412, 403], [720, 704], [1850, 1806], [5012, 5056], [5012, 5055], [1534, 1507], [1507, 1580])
UNION ALL
SELECT coalesce(max(seq), 0) + 1, 1534, 1580, DATE '2024-01-01' FROM code_changes
