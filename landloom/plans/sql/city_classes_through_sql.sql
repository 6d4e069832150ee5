SELECT featurecla, count(*) AS n_rows, count(lon) AS n_points FROM city_points GROUP BY featurecla
