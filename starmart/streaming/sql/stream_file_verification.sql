-- Valid and stale files per landing date.
WITH checked AS (
    SELECT file_name, file_bytes, landed_at, md5(file_bytes) AS md5_hex,
           (SELECT count(*) FROM manifest_lines
            WHERE contains(line_text, file_name) AND contains(line_text, md5(file_bytes))
           ) AS matching_lines
    FROM landed_files
)
SELECT landed_at::DATE AS landing_date, count(*) FILTER (matching_lines = 1) AS valid_files,
       count(*) FILTER (matching_lines <> 1) AS stale_files,
       sum(octet_length(file_bytes))::BIGINT AS total_bytes
FROM checked
GROUP BY ALL
