-- uses: judged_headers
SELECT document_id, source_file_path, document_type, business_document_number, seller_name,
    total_amount, total_variance, validation_status,
    concat_ws(',',
        CASE WHEN document_type IS NULL THEN 'MISSING_DOCUMENT_TYPE' END,
        CASE WHEN document_type NOT IN ('invoice', 'purchase_order', 'receipt')
            THEN 'UNSUPPORTED_DOCUMENT_TYPE' END,
        CASE WHEN business_document_number IS NULL THEN 'MISSING_DOCUMENT_NUMBER' END,
        CASE WHEN total_amount IS NULL THEN 'MISSING_TOTAL_AMOUNT' END,
        CASE WHEN total_amount < 0 THEN 'INVALID_TOTAL_AMOUNT' END,
        CASE WHEN total_amount IS NOT NULL AND (total_variance IS NULL OR total_variance > 0.02)
            THEN 'TOTAL_MISMATCH' END) AS failed_rules,
    parsed_document.error AS parse_error,
    bool_or(validation_status = 'VALID') OVER (PARTITION BY document_id) AS has_valid_copy
FROM judged_headers QUALIFY validation_status <> 'VALID'
