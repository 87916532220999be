-- uses: header_texts
SELECT document_id, field_name, CAST(sum(paths) AS BIGINT) AS path_count, count(*) AS value_count,
    max(paths) AS majority_count
FROM (
    SELECT document_id, field_name, field_value, count(DISTINCT source_file_path) AS paths
    FROM header_texts GROUP BY ALL
)
GROUP BY ALL HAVING count(*) > 1
