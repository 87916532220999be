-- uses: page_elements
SELECT DISTINCT raw_value AS printed,
    CAST(try_strptime(raw_value, [
        '%Y-%m-%d', '%m/%d/%Y', '%d.%m.%Y', '%b %d, %Y', '%B %d, %Y', '%d %b %Y', '%d %B %Y'
    ]) AS DATE) AS day
FROM page_elements WHERE regexp_matches(raw_value, '^\d{4}-|\D\d{4}$')
