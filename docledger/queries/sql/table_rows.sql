-- uses: page_elements
SELECT *, [trim(cell, ' ') FOR cell IN string_split(text, '|')] AS cells
FROM page_elements WHERE type = 'table_row' AND text IS NOT NULL
