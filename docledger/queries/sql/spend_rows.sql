-- uses: gold_documents
SELECT *, CAST(date_trunc('month', document_date) AS DATE) AS spend_month,
    seller_name AS vendor_name
FROM gold_documents WHERE document_type IN ('invoice', 'receipt')
