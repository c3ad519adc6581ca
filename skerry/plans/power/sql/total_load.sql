SELECT * FROM {{aligned_load counted}}
