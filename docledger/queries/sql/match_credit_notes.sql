-- uses: first_copies, judged_lines
WITH ledger AS (
    SELECT *, validation_status <> 'VALID' AS is_credit_note FROM first_copies
    WHERE document_type = 'invoice' AND (validation_status = 'VALID'
        OR validation_status = 'INVALID_TOTAL_AMOUNT' AND total_variance <= 0.02)
), sold AS (
    SELECT d.*, l.item, abs(l.unit_price) AS price FROM ledger d JOIN judged_lines l USING (row_id)
), reversals AS (
    SELECT c.document_id, c.total_amount AS credit, i.document_id AS reversed_document_id
    FROM (FROM sold WHERE is_credit_note) c JOIN (FROM sold WHERE NOT is_credit_note) i
        ON i.vendor_key = nullif(c.vendor_key, '') AND i.item = c.item AND i.price = c.price
        AND i.currency IS NOT DISTINCT FROM c.currency
        AND upper(i.buyer_name) IS NOT DISTINCT FROM upper(c.buyer_name)
        AND upper(i.purchase_order_number) IS NOT DISTINCT FROM upper(c.purchase_order_number)
        AND i.document_date <= c.document_date
    QUALIFY row_number() OVER (
        PARTITION BY c.document_id ORDER BY i.document_date DESC, i.document_id) = 1
)
SELECT document_id, vendor_key, currency, is_credit_note, total_amount, reversed_document_id,
    total_amount - coalesce(credit, 0) + coalesce(
        (SELECT sum(r.credit) FROM reversals r WHERE r.reversed_document_id = d.document_id), 0
    ) AS net_amount,
    sum(total_amount) OVER (PARTITION BY vendor_key, currency) AS vendor_net_spend
FROM ledger d LEFT JOIN reversals USING (document_id)
