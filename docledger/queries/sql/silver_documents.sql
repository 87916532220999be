-- uses: judged_headers
SELECT document_id, source_file_path, source_file_name, file_extension, file_size_bytes,
    source_modified_at, ingested_at, parsed_at, extracted_at,
    document_type, business_document_number, document_number, invoice_number,
    purchase_order_number, receipt_number, document_date, due_date, requested_ship_date, currency,
    seller_name, buyer_name, bill_to_address, ship_to_address, payment_method, payment_terms, notes,
    subtotal, tax_amount, shipping_amount, discount_amount, total_amount,
    calculated_total, total_variance, validation_status
FROM judged_headers
