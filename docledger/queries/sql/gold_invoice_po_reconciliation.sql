-- uses: judged_headers
SELECT i.document_id AS invoice_document_id, i.invoice_number,
    i.purchase_order_number AS invoice_po_number, i.seller_name AS invoice_vendor_name,
    i.currency AS invoice_currency, i.total_amount AS invoice_total,
    o.document_id AS purchase_order_document_id, o.business_document_number AS matched_po_number,
    o.seller_name AS purchase_order_vendor_name, o.currency AS purchase_order_currency,
    o.total_amount AS purchase_order_total,
    CASE
        WHEN i.po_number IS NULL THEN 'INVOICE_HAS_NO_PO_NUMBER'
        WHEN o.document_id IS NULL THEN 'PO_NOT_FOUND'
        WHEN i.vendor_key <> o.vendor_key THEN 'VENDOR_MISMATCH'
        WHEN i.currency <> o.currency THEN 'CURRENCY_MISMATCH'
        WHEN i.total_amount > o.total_amount THEN 'INVOICE_EXCEEDS_PO'
        ELSE 'MATCHED'
    END AS match_status
FROM (FROM judged_headers WHERE validation_status = 'VALID' AND document_type = 'invoice') i
LEFT JOIN (FROM judged_headers WHERE validation_status = 'VALID'
    AND document_type = 'purchase_order') o
    ON i.po_number = o.po_number
