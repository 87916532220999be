-- uses: valid_originals
SELECT * FROM valid_originals WHERE document_type = 'purchase_order' AND po_number <> ''
QUALIFY row_number() OVER (
    PARTITION BY po_number ORDER BY document_date DESC NULLS LAST, document_id DESC) = 1
