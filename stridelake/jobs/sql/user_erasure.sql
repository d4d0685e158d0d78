WITH objects AS (SELECT * FROM lake_objects WHERE lower(object_key) LIKE '%.csv'),
lines AS (
    SELECT object_key, unnest(each_line) AS line, generate_subscripts(each_line, 1) AS line_no
    FROM (SELECT object_key, regexp_extract_all(body, '[^\n]*\n|[^\n]+') AS each_line FROM objects)
),
filled AS (
    SELECT *, first_value(line) OVER in_order AS header_line, row_number() OVER in_order > 1 AS is_row
    FROM lines
    WHERE NOT regexp_full_match(line, IF(line_no = 1, '\x{FEFF}?', '') || ' *(\r?\n)?')
    WINDOW in_order AS (PARTITION BY object_key ORDER BY line_no)
),
-- Each data row is read as a file of its own, under its object's header.
files AS (
    SELECT struct_pack(object_key, line_no) AS name, 'daily_activity' AS table_name,
           header_line || line AS body
    FROM filled
    WHERE is_row
),
judged AS (
    SELECT a.name.object_key, a.name.line_no, list_contains(header, 'Id') AS has_id,
           coalesce(user_id = 9999999999, false) AS is_erased
    FROM {file_activity} a JOIN {parsed_files} p ON p.name = a.name
),
erased AS (
    SELECT object_key, count(*) FILTER (is_erased) AS rows_removed,
           count(*) FILTER (NOT is_erased) AS rows_kept, bool_or(NOT has_id) AS is_unchecked,
           coalesce(string_agg(line, '' ORDER BY line_no) FILTER (is_erased IS NOT true), '') AS kept
    FROM objects
    LEFT JOIN lines USING (object_key)
    LEFT JOIN judged USING (object_key, line_no)
    GROUP BY ALL
)
SELECT object_key,
       CASE WHEN is_unchecked THEN 'unchecked' WHEN rows_removed > 0 THEN 'rewritten' ELSE 'clean'
       END AS state,
       rows_removed, rows_kept, sha256(kept) AS body_sha256, strlen(kept) AS byte_size
FROM erased
