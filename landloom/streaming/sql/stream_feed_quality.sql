SELECT
    to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
    count(*) AS n_rows,
    count(*) - count(DISTINCT point_id) AS n_repeats,
    count(DISTINCT point_id) FILTER (lon IS NULL OR lat IS NULL) AS n_null,
    count(DISTINCT point_id) FILTER (NOT isfinite(lon * 0 + lat * 0)) AS n_invalid,
    count(DISTINCT point_id) FILTER (
        isfinite(lon) AND isfinite(lat) AND (abs(lon) > 180 OR abs(lat) > 90)
    ) AS n_out_of_range,
    count(DISTINCT point_id) FILTER (lon = 0 AND lat = 0) AS n_zero,
    count(DISTINCT point_id) FILTER (
        epoch_us(received_at) - epoch_us(observed_at) > 3600e6
    ) AS n_late
FROM survey_points
GROUP BY ALL
