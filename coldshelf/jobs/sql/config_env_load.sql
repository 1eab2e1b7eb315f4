-- The APP names of each book's .env file as dotted keys.
WITH
files AS (
  SELECT book, string_split_regex(content, '\r\n|\r|\n') AS lines FROM book_files
  WHERE path = '.env'),
lines AS (
  SELECT book, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no,
    ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS spaces
  FROM files),
read AS (
  SELECT *, count(*) FILTER (NOT contains(line, '=')) OVER (PARTITION BY book)::INT AS bad_lines,
    trim(split_part(line, '=', 1), spaces) AS name
  FROM lines WHERE line <> '' AND NOT starts_with(line, '#'))
SELECT book, trim(replace(name[4:], '__', '.'), '.') AS key,
  trim(line[instr(line, '=') + 1:], spaces) AS value, line_no, bad_lines
FROM read WHERE contains(line, '=') AND starts_with(name, 'APP')
QUALIFY row_number() OVER (PARTITION BY book, key ORDER BY line_no DESC) = 1
