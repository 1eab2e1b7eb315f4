-- The entries that dates, ids, a custom value and no option select.
WITH
timed AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(
      created_at, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?)?')
    THEN try_cast(created_at AS TIMESTAMP) END AS created_at)
  FROM archive_catalog),
entries AS (SELECT * FROM timed WHERE chapters = 'accounts')
SELECT 'all' AS request, backup_name, id FROM entries
UNION SELECT 'custom', backup_name, id FROM entries WHERE market = 'north'
UNION SELECT 'ids', backup_name, id FROM entries WHERE id IN ('1', '11')
UNION SELECT 'dates', backup_name, id FROM entries
WHERE created_at BETWEEN '2023-01-01' AND '2024-06-30'
