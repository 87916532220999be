-- uses: original_invoices
SELECT document_id, first(document_id) OVER resent AS original_document_id, vendor_key, number_key,
    total_amount,
    total_amount = first(total_amount) OVER resent
        AND currency IS NOT DISTINCT FROM first(currency) OVER resent AS same_amount
FROM original_invoices WHERE vendor_key <> '' AND number_key <> ''
WINDOW resent AS (PARTITION BY vendor_key, number_key ORDER BY ingested_at, document_id)
QUALIFY document_id <> original_document_id
