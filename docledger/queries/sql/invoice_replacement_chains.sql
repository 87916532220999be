-- uses: original_invoices
-- The walk runs from the originals forward, so it never enters a loop.
WITH RECURSIVE numbered AS (
    SELECT vendor_key, upper(invoice_number) AS invoice_key, document_id,
        nullif(upper(regexp_extract(notes, '(?i:replaces invoice )([A-Za-z0-9/-]+)', 1)), '')
            AS replaces_key
    FROM original_invoices WHERE vendor_key <> '' AND invoice_key <> ''
    QUALIFY row_number() OVER (PARTITION BY vendor_key, invoice_key ORDER BY ingested_at,
        document_id) = 1
), walks AS (
    SELECT n.vendor_key, n.invoice_key, n.invoice_key AS original_key, 0 AS depth
    FROM numbered n ANTI JOIN numbered p
        ON p.vendor_key = n.vendor_key AND p.invoice_key = n.replaces_key
    UNION ALL
    SELECT n.vendor_key, n.invoice_key, original_key, depth + 1
    FROM walks w JOIN numbered n ON w.vendor_key = n.vendor_key AND w.invoice_key = n.replaces_key
)
SELECT n.*, original_key, depth, EXISTS (
    FROM numbered c WHERE c.vendor_key = n.vendor_key AND c.replaces_key = n.invoice_key
        AND c.invoice_key <> n.invoice_key
) AS is_superseded
FROM numbered n LEFT JOIN walks USING (vendor_key, invoice_key)
