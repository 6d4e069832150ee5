SELECT
    unnest([0, 1, 2, 3, 4]) AS break_index,
    unnest([
        coalesce(v[1 + floor(p::DOUBLE * (len(v) - 1))::BIGINT], 0)
        FOR p IN [0.2, 0.4, 0.6, 0.8, 0.95]
    ]) AS pop_max
FROM (SELECT list(pop_max ORDER BY pop_max) AS v FROM cities WHERE pop_max IS NOT NULL)
