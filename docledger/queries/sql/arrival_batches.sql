WITH moments AS (
    SELECT source_modified_at, coalesce(
        epoch_us(source_modified_at) - epoch_us(lag(source_modified_at) OVER in_time) > 60000000,
        true
    ) AS starts
    FROM (SELECT DISTINCT source_modified_at FROM extracted_documents)
    WINDOW in_time AS (ORDER BY source_modified_at)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (ORDER BY source_modified_at)
        AS batch_number FROM moments
)
SELECT batch_number, min(source_modified_at) AS first_file_at,
    max(source_modified_at) AS last_file_at,
    count(*) AS file_count, count(DISTINCT document_id) AS document_count,
    CAST(sum(file_size_bytes) AS BIGINT) AS total_bytes
FROM (SELECT DISTINCT * FROM extracted_documents) JOIN numbered USING (source_modified_at)
GROUP BY batch_number
