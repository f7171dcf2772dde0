SELECT * EXCLUDE (is_stored) FROM ${shared/search_cells} WHERE NOT is_stored
