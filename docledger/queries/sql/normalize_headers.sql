-- uses: typed_headers
SELECT document_id, source_file_path,
    document_type, business_document_number, document_number, invoice_number,
    purchase_order_number, receipt_number, document_date, due_date, requested_ship_date, currency,
    seller_name, buyer_name, bill_to_address, ship_to_address, payment_method, payment_terms, notes,
    subtotal, tax_amount, shipping_amount, discount_amount, total_amount
FROM typed_headers
