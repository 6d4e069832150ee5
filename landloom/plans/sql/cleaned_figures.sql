SELECT code, line_id, city_count, sum_pop_max FROM figure_lines
