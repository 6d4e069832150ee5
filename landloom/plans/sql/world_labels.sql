SELECT region_id, display_name, pop_label, legend FROM classed_regions WHERE extent = 'world'
