SELECT region_id, code, line_id, city_count, sum_pop_max FROM region_figures
