-- uses: first_copies
SELECT document_id, source_file_path, ingested_at, copy_count, document_type,
    business_document_number, seller_name, currency, total_amount, validation_status
FROM first_copies JOIN (
    SELECT document_id, count(DISTINCT source_file_path) AS copy_count
    FROM extracted_documents GROUP BY document_id
) USING (document_id)
