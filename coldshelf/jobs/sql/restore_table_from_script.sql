-- The log rows that the scripts insert.
WITH
marked AS (SELECT *, regexp_matches(line, ';[ \t\n\r\v\f]*$')::INT AS ends FROM script_lines),
numbered AS (
  SELECT *, (sum(ends) OVER (PARTITION BY file ORDER BY line_no) - ends)::BIGINT AS stmt_no
  FROM marked),
joined AS (
  SELECT file, stmt_no, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
    string_agg(line, chr(10) ORDER BY line_no) AS statement
  FROM numbered GROUP BY file, stmt_no HAVING max(ends) = 1),
statements AS (
  SELECT *, regexp_matches(statement, 'DROP DATABASE|CREATE DATABASE|\\connect', 'i') AS is_skipped
  FROM joined),
matched AS (
  SELECT file, last_line_no AS line_no, regexp_extract(
    statement,
    '^(?:(?:--[^\n]*)?\n)*INSERT INTO "app_logs" \(log_id, logged_at, level, message\) VALUES \('
      || repeat($$(NULL|'(?:[^']|'')*'), $$, 3) || $$(NULL|'(?:[^']|'')*')\);[ \t\n\r\v\f]*\z$$,
    ['a', 'b', 'c', 'd']) AS m
  FROM statements WHERE NOT is_skipped),
texts AS (
  SELECT file, line_no,
    [if(x = 'NULL', NULL, replace(x[2:-2], '''''', '''')) FOR x IN [m.a, m.b, m.c, m.d]] AS v
  FROM matched)
SELECT file, line_no, try_cast(v[1] AS BIGINT) AS log_id, try_cast(v[2] AS TIMESTAMP) AS logged_at,
  v[3] AS level, v[4] AS message
FROM texts
WHERE regexp_full_match(v[1], '\d{1,18}') AND (v[2] IS NULL OR (logged_at IS NOT NULL
  AND regexp_full_match(v[2], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d')))
