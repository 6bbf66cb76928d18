-- Sorted filter values per facet, numbered from 1.
WITH v AS (
  SELECT DISTINCT 'age' AS facet, CAST(age AS VARCHAR) AS value, CAST(age AS BIGINT) AS num FROM app_users WHERE age IS NOT NULL
  UNION ALL SELECT DISTINCT 'profession', profession, NULL FROM app_users WHERE profession IS NOT NULL
  UNION ALL SELECT DISTINCT 'category', category, NULL FROM shops WHERE category IS NOT NULL
  UNION ALL SELECT 'shop_name', shop_name, NULL FROM shops WHERE shop_name IS NOT NULL)
SELECT facet, CAST(row_number() OVER (PARTITION BY facet ORDER BY num, value COLLATE "C") AS INTEGER) AS position, value
FROM v
