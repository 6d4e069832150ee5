SELECT * FROM admin1 WHERE admin = 'Canada'
