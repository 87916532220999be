-- uses: valid_originals
SELECT * FROM valid_originals WHERE document_type = 'invoice'
