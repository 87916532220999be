WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY document_id ORDER BY ingested_at, source_file_path) AS place
    FROM (SELECT DISTINCT * FROM extracted_documents)
)
SELECT document_id, count(*) AS path_count, arg_min(source_file_path, place) AS first_path,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
    CAST(sum(file_size_bytes) FILTER (place > 1) AS BIGINT) AS extra_bytes,
    CAST(coalesce(sum(parsed_document.page_count) FILTER (place > 1), 0) AS BIGINT) AS extra_pages
FROM ranked GROUP BY document_id HAVING count(*) > 1
