-- uses: po_cumulative_billing
SELECT i.document_id AS invoice_document_id, o.po_number, o.document_id AS order_document_id,
    abs(i.total_amount - o.total_amount) AS amount_gap,
    i.document_date - o.document_date AS days_apart,
    count(*) OVER (PARTITION BY i.document_id) AS candidate_count
FROM (FROM original_invoices ANTI JOIN current_orders USING (po_number)) i
JOIN (FROM current_orders ANTI JOIN po_cumulative_billing USING (po_number)) o
    USING (vendor_key, currency)
WHERE days_apart BETWEEN 0 AND 90 AND CAST(amount_gap AS DECIMAL(30, 2)) * 20 <= o.total_amount
QUALIFY row_number() OVER (
    PARTITION BY i.document_id ORDER BY amount_gap, days_apart, o.po_number) = 1
