-- uses: first_copies
SELECT * FROM first_copies WHERE validation_status = 'VALID'
