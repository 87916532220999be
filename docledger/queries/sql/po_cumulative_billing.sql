-- uses: current_orders, original_invoices
SELECT i.document_id AS invoice_document_id, po_number, o.document_id AS order_document_id,
    i.document_date AS invoice_date, i.total_amount AS invoice_total, o.total_amount AS order_total,
    sum(i.total_amount) OVER (
        PARTITION BY po_number ORDER BY i.document_date NULLS LAST, i.document_id)
            AS cumulative_billed,
    order_total - cumulative_billed AS remaining_amount, remaining_amount < 0 AS exceeds_order
FROM original_invoices i JOIN current_orders o USING (po_number)
WHERE (i.currency <> o.currency) IS NOT TRUE
