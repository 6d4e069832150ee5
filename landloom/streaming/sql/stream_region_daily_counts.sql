SELECT
    region_id,
    make_timestamp(epoch_us(observed_at))::DATE AS day,
    count(*) AS n_points,
    count(DISTINCT device_id) AS n_devices
FROM located_fixes JOIN fix_regions USING (point_id)
WHERE NOT late
GROUP BY ALL
