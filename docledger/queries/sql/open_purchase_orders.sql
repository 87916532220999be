-- uses: po_cumulative_billing
SELECT po_number, document_id AS order_document_id, seller_name AS vendor_name, currency,
    total_amount AS order_total, count(invoice_document_id) AS invoice_count,
    coalesce(sum(invoice_total), 0) AS billed_total, total_amount - billed_total AS open_amount,
    max(invoice_date) AS last_invoice_date,
    DATE '2024-12-31' - requested_ship_date AS days_past_ship_date
FROM current_orders LEFT JOIN po_cumulative_billing USING (po_number)
GROUP BY po_number, document_id, seller_name, currency, total_amount, requested_ship_date
HAVING open_amount > 0.02
