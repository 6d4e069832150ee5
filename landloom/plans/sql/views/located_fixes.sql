-- Parquet statistics leave NaN out, so DuckDB may skip a range test that a NaN would fail.
SELECT DISTINCT *, epoch_us(received_at) - epoch_us(observed_at) > 3600e6 AS late
FROM survey_points
WHERE isfinite(lon + lat) AND abs(lon) <= 180 AND abs(lat) <= 90
