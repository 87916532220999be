-- uses: po_cumulative_billing, judged_lines
WITH sides AS (
    SELECT po_number, item, d.document_type, sum(quantity) AS quantity, max(unit_price) AS price
    FROM valid_originals d JOIN judged_lines USING (row_id)
    WHERE item <> '' AND d.document_id IN (
        SELECT unnest([invoice_document_id, order_document_id]) FROM po_cumulative_billing)
    GROUP BY ALL
)
SELECT po_number, item, o.quantity AS ordered_quantity, b.quantity AS billed_quantity,
    o.price AS ordered_price, b.price AS billed_price,
    CASE
        WHEN o.document_type IS NULL THEN 'NOT_ORDERED'
        WHEN b.document_type IS NULL THEN 'NOT_BILLED'
        WHEN b.price > o.price THEN 'PRICE_ABOVE_ORDER'
        WHEN b.quantity > o.quantity THEN 'QUANTITY_ABOVE_ORDER'
        WHEN b.quantity < o.quantity THEN 'QUANTITY_BELOW_ORDER'
        ELSE 'MATCHED'
    END AS item_status
FROM (FROM sides WHERE document_type = 'purchase_order') o
FULL JOIN (FROM sides WHERE document_type = 'invoice') b USING (po_number, item)
