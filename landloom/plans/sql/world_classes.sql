SELECT region_id, city_count, class_index, color FROM classed_regions WHERE extent = 'world'
