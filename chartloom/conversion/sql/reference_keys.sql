-- uses: links
SELECT * FROM links WHERE field NOT LIKE 'participant%'
