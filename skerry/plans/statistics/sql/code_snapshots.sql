SELECT * FROM {{listed_codes}} WHERE date IN (SELECT date FROM {{change_log_edited}})
