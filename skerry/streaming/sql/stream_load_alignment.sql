SELECT * FROM {{aligned_load true}}
