-- uses: gold_documents
SELECT document_id, receipt_number, document_date AS transaction_date, seller_name AS merchant_name,
    currency, subtotal, tax_amount, total_amount, payment_method, source_file_name
FROM gold_documents WHERE document_type = 'receipt'
