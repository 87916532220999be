-- uses: valid_originals
WITH RECURSIVE quoted AS (
    SELECT document_id, unnest(['', '', nullif(vendor_key, ''), nullif(vendor_key, '')]) AS issuer,
        upper(unnest([
            purchase_order_number,
            CASE WHEN document_type = 'purchase_order' THEN business_document_number END,
            invoice_number,
            CASE WHEN document_type = 'invoice'
                THEN regexp_extract(notes, '(?i:replaces invoice )([A-Za-z0-9/-]+)', 1) END
        ])) AS number
    FROM valid_originals
), links AS MATERIALIZED (
    SELECT DISTINCT a.document_id AS one, b.document_id AS other
    FROM quoted a JOIN quoted b USING (issuer, number) WHERE regexp_matches(number, '\d')
), reached AS (
    SELECT document_id, document_id AS start FROM valid_originals
    WHERE document_id NOT IN (SELECT one FROM links WHERE other < one)
    UNION
    SELECT other, start FROM reached JOIN links ON one = document_id
)
SELECT document_id, document_type, min(start) AS family_id, count(*) OVER family AS family_size,
    count(*) FILTER (document_type = 'purchase_order') OVER family AS order_count,
    count(*) FILTER (document_type = 'invoice') OVER family AS invoice_count,
    count(*) FILTER (document_type = 'receipt') OVER family AS receipt_count
FROM valid_originals JOIN reached USING (document_id)
GROUP BY document_id, document_type WINDOW family AS (PARTITION BY min(start))
