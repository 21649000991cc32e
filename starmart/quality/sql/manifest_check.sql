-- The manifest lines that match each landed file.
WITH checked AS (
    SELECT file_name, file_bytes, landed_at, md5(file_bytes) AS md5_hex,
           (SELECT count(*) FROM manifest_lines
            WHERE contains(line_text, file_name) AND contains(line_text, md5(file_bytes))
           ) AS matching_lines
    FROM landed_files
)
SELECT file_name, md5_hex, matching_lines, matching_lines = 1 AS is_current FROM checked
