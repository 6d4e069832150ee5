SELECT point_id, id AS region_id FROM covers WHERE source = 'fixes' AND layer = 'admin1'
