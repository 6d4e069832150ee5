SELECT 'adm1_code' AS key_name, count(*) AS duplicate_rows
FROM (SELECT 1 FROM admin1 QUALIFY count(*) OVER (PARTITION BY adm1_code) > 1)
