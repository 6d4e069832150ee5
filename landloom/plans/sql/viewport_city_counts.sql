WITH sane AS (
    SELECT * FROM map_views
    WHERE isfinite(xmin) AND isfinite(xmax) AND isfinite(ymin) AND isfinite(ymax) AND ymin <= ymax
),
answers AS (
    SELECT
        view_id,
        count(city_id) AS city_count,
        coalesce(sum(pop_max), 0)::BIGINT AS sum_pop_max,
        first(city_id ORDER BY coalesce(pop_max, 0) DESC, city_id) AS top_city_id
    FROM sane
    LEFT JOIN city_points ON located AND lat > ymin AND lat < ymax
        AND if(xmin > xmax, lon > xmin OR lon < xmax, lon > xmin AND lon < xmax)
    GROUP BY view_id
)
SELECT view_id, city_count, sum_pop_max, top_city_id
FROM map_views LEFT JOIN answers USING (view_id)
