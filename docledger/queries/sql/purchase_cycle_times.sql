-- uses: po_cumulative_billing, invoice_payments
SELECT vendor_key, step, count(*) AS invoice_count, quantile_disc(days, 0.5) AS median_days
FROM (
    SELECT i.vendor_key,
        unnest(['order_to_invoice', 'invoice_to_payment', 'due_to_payment']) AS step,
        unnest([i.document_date - o.document_date, paid_on - i.document_date, paid_on - i.due_date])
            AS days
    FROM original_invoices i
    JOIN invoice_payments USING (document_id)
    LEFT JOIN po_cumulative_billing ON invoice_document_id = i.document_id
    LEFT JOIN current_orders o ON order_document_id = o.document_id
)
WHERE days IS NOT NULL GROUP BY ALL
