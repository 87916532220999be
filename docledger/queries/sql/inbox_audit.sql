WITH delivered AS (
    SELECT 1 AS delivery, *, NULL AS earlier FROM inbox_files
    UNION ALL
    SELECT 2, l.*, i.content FROM later_files l LEFT JOIN inbox_files i USING (path)
), judged AS (
    SELECT *, sha256(content) AS document_id,
        CASE
            WHEN earlier <> content THEN 'PATH_SEEN_CHANGED'
            WHEN earlier = content THEN 'PATH_SEEN_SAME'
            WHEN contains('/' || path, '/_') OR contains('/' || path, '/.') THEN 'HIDDEN'
            WHEN octet_length(content) = 0 THEN 'EMPTY'
            WHEN NOT regexp_matches(lower(path), '\.(pdf|png|jpe?g|tiff?|docx?|pptx?)$')
                THEN 'UNSUPPORTED_EXTENSION'
        END AS dropped
    FROM delivered
), ordered AS (
    SELECT *, first(path) OVER (
        PARTITION BY document_id, dropped ORDER BY delivery, modification_time, path) AS first_path
    FROM judged
)
SELECT delivery, path, document_id,
    coalesce(dropped, CASE WHEN path = first_path THEN 'NEW' ELSE 'COPY' END) AS outcome,
    CASE WHEN outcome = 'COPY' THEN first_path END AS original_path
FROM ordered
