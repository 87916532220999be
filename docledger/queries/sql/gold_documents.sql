-- uses: silver_documents
SELECT * FROM silver_documents WHERE validation_status = 'VALID'
