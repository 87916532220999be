WITH files AS (
    SELECT CAST(date_trunc('month', parsed_at AT TIME ZONE 'UTC') AS DATE) AS parse_month,
        file_extension, parsed_document.error AS error, parsed_document.page_count AS pages,
        error IS NOT NULL OR coalesce(len(parsed_document.elements), 0) = 0 AS failed,
        count(error) OVER (PARTITION BY parse_month, file_extension, error) AS error_count
    FROM (SELECT DISTINCT * FROM parsed_documents)
)
SELECT parse_month, file_extension, count(*) AS file_count,
    count(*) FILTER (failed) AS failed_count,
    failed_count / file_count AS failure_rate,
    CAST(coalesce(sum(pages) FILTER (NOT failed), 0) AS BIGINT) AS page_count,
    first(error ORDER BY error_count DESC, error) AS top_error
FROM files GROUP BY parse_month, file_extension
