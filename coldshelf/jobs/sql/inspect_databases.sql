-- Every database but the templates with its size, and the total in GB.
WITH
report AS (
  SELECT database_name, count(*) AS table_count, coalesce(sum(total_bytes), 0)::BIGINT AS bytes
  FROM db_tables WHERE NOT is_template GROUP BY ALL)
SELECT *,
  [floor(bytes / 1024 ** k + 0.5)::BIGINT
     || ' ' || ['bytes', 'kB', 'MB', 'GB', 'TB', 'PB'][k + 1]
   FOR k IN range(6) IF floor(bytes / 1024 ** k + 0.5) < 10240][1] AS size,
  printf('%.2f', sum(bytes) OVER () / 1024 ** 3)::DOUBLE AS total_gb
FROM report
