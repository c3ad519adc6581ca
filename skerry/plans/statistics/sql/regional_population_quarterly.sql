SELECT * FROM {{spliced_population cube_cells}}
