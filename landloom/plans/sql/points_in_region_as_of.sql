WITH lowest AS (
    SELECT point_id, region_id, adm1_code, region_versions.name, change_id
    FROM located_fixes JOIN covers USING (point_id) JOIN region_versions USING (layer, id)
    WHERE source = 'fixes'
        AND (valid_from IS NULL OR valid_from <= observed_at)
        AND (valid_to IS NULL OR observed_at < valid_to)
    QUALIFY region_id = min(region_id) OVER (PARTITION BY point_id)
)
SELECT point_id, region_id, adm1_code, lowest.name, change_id
FROM located_fixes LEFT JOIN lowest USING (point_id)
