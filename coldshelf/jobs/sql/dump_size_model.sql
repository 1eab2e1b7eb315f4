-- The newest campaign dumps against the size that earlier backups predict.
WITH
examples AS (
  SELECT backup_name, id, size_bytes, count(*) AS row_count
  FROM archived_campaigns JOIN store_objects
    ON object_key = backup_name || '/chapters/accounts/' || id || '/campaigns.dump'
  WHERE size_bytes > 0 GROUP BY ALL),
model AS (
  SELECT regr_intercept(ln(size_bytes), ln(row_count)) AS intercept,
    regr_slope(ln(size_bytes), ln(row_count)) AS slope
  FROM examples WHERE backup_name <> 'bk-2024-12' HAVING count(DISTINCT row_count) > 1),
scored AS (
  SELECT id, row_count, size_bytes,
    exp((SELECT intercept FROM model) + (SELECT slope FROM model) * ln(row_count))
      AS predicted_bytes
  FROM examples WHERE backup_name = 'bk-2024-12')
SELECT *, size_bytes < predicted_bytes / 4 AS is_suspect FROM scored
