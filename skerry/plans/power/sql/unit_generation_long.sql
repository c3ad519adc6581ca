SELECT * EXCLUDE (day) FROM {{accepted_frame_cells}}
