SELECT
    (SELECT count(*) FROM survey_points) AS n_rows,
    count(*) AS n_points,
    min(lon) AS min_lon, min(lat) AS min_lat, max(lon) AS max_lon, max(lat) AS max_lat
FROM survey_points
WHERE isfinite(lon) AND isfinite(lat)
