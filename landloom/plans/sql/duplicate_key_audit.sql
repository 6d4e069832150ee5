WITH keys AS (
    SELECT
        unnest([1, 2, 3, 4, 5]) AS preference,
        unnest(['adm1_code', 'iso_3166_2', 'gn_id', 'adm0_a3 / name', 'admin / name']) AS key_name,
        unnest([[adm1_code], [iso_3166_2], [gn_id::TEXT], [adm0_a3, name], [admin, name]]) AS held
    FROM admin1
)
SELECT
    preference,
    key_name,
    count(*) AS n_values,
    count(*) FILTER (n > 1) AS duplicate_values,
    sum(if(n > 1, n, 0))::BIGINT AS duplicate_rows,
    sum(if(list_count(held) < len(held), n, 0))::BIGINT AS null_rows
FROM (SELECT *, count(*) AS n FROM keys GROUP BY ALL)
GROUP BY ALL
