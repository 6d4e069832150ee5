SELECT * EXCLUDE (extent) FROM classed_regions WHERE extent = 'home'
