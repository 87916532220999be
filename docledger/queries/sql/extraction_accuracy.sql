-- uses: rule_extractions
WITH chosen AS (
    SELECT * FROM rule_extractions NATURAL JOIN parsed_documents
    QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY source_file_path) = 1
), pairs AS (
    SELECT file_extension,
        unnest(['document_type', 'document_number', 'document_date', 'seller_name', 'total_amount'])
            AS field_name,
        unnest([c.document_type, c.document_number, c.document_date::VARCHAR, c.seller_name,
            c.total_amount::VARCHAR]) AS extracted,
        unnest([r.document_type, r.document_number, r.document_date::VARCHAR, r.seller_name,
            r.total_amount::DECIMAL(20, 4)::VARCHAR]) AS label
    FROM chosen c JOIN document_reviews r USING (document_id)
)
SELECT file_extension, field_name, count(*) AS reviewed_count, count(extracted) AS extracted_count,
    count(*) FILTER (extracted = label) AS correct_count,
    correct_count / nullif(extracted_count, 0) AS precision_rate,
    correct_count / reviewed_count AS recall_rate
FROM pairs WHERE label IS NOT NULL GROUP BY file_extension, field_name
