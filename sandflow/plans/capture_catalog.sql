-- Captures one folder below the corpus root, with family and sample names.
SELECT path, regexp_extract(path, '^captures/([^/]+)/([^/]+\.pcapng)$', 1) AS family,
       regexp_replace(regexp_extract(path, '^captures/([^/]+)/([^/]+\.pcapng)$', 2), '\.[^.]*$', '.csv') AS sample,
       length, modified
FROM capture_files WHERE regexp_matches(path, '^captures/([^/]+)/([^/]+\.pcapng)$')
