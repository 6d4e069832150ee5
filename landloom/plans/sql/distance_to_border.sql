SELECT city_id, region_id, if(gap < 1e-8, 0, gap) AS distance_deg
FROM city_regions JOIN city_border_distances USING (city_id, region_id)
