-- uses: valid_originals
SELECT depth, currency, CASE WHEN depth >= 2 THEN d.buyer_name END AS buyer_name,
    CASE WHEN depth >= 3 THEN year(document_date) END AS spend_year,
    CASE WHEN depth >= 4 THEN seller_name END AS vendor_name, count(*) AS document_count,
    coalesce(sum(total_amount) FILTER (document_type = 'invoice'), 0) AS invoice_spend,
    coalesce(sum(total_amount) FILTER (document_type = 'receipt'), 0) AS receipt_spend,
    sum(total_amount) AS total_spend
FROM valid_originals d, (SELECT unnest([1, 2, 3, 4]) AS depth)
WHERE document_type IN ('invoice', 'receipt') GROUP BY 1, 2, 3, 4, 5
