-- The files that a run visits, in their order within each folder.
WITH
files AS (SELECT book, path, string_split(path, '/') AS parts FROM book_files),
kept AS (
  SELECT book, path, coalesce(array_to_string(parts[:-2], '/'), '') AS folder,
    parts[-1] AS file_name
  FROM files
  WHERE (ends_with(path, '.sql') OR ends_with(path, '.dump'))
    AND [part FOR part IN parts IF starts_with(part, '_')] = []
    AND NOT list_contains(parts[:-2], 'hook'))
SELECT *, row_number() OVER (
  PARTITION BY book, folder
  ORDER BY list_position(['size.sql', 'select.sql', 'backup.sql', 'delete.sql'], file_name)
    NULLS LAST, file_name)::INT AS position
FROM kept
