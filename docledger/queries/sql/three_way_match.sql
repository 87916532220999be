-- uses: po_cumulative_billing, invoice_payments
SELECT document_id, vendor_key, currency, total_amount, order_document_id,
    CASE WHEN exceeds_order THEN 'ORDER_EXCEEDED' WHEN NOT exceeds_order THEN 'WITHIN_ORDER'
        ELSE 'NO_ORDER' END AS order_status,
    receipt_count, paid_total,
    CASE
        WHEN receipt_count = 0 THEN 'NO_RECEIPT'
        WHEN paid_total < total_amount - 0.02 THEN 'UNDERPAID'
        WHEN paid_total - 0.02 > total_amount THEN 'OVERPAID'
        ELSE 'PAID'
    END AS payment_status
FROM original_invoices
JOIN invoice_payments USING (document_id)
LEFT JOIN po_cumulative_billing ON invoice_document_id = document_id
