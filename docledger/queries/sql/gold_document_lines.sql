-- uses: silver_document_lines, gold_documents
SELECT document_id, l.document_type, l.business_document_number, line_number, description, quantity,
    unit_price, line_amount, l.currency, line_validation_status
FROM silver_document_lines l JOIN gold_documents USING (document_id)
