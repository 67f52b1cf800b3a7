-- Whether cleaning reads each file of the flow tree, with its labels or the reason it is skipped.
WITH x AS (
  SELECT path, header, size_bytes, regexp_matches(path, '^flows/([^/]+)/([^/]+)$') AS one_deep,
         suffix(regexp_extract(path, '([^/]*)$', 1), '.csv') AS is_csv FROM flow_files),
y AS (SELECT *, CASE WHEN NOT is_csv THEN 'not_csv' WHEN NOT one_deep THEN 'wrong_depth'
                     WHEN size_bytes = 0 OR header IS NULL THEN 'empty'
                     WHEN size_bytes <= octet_length(encode(header)) + 2 THEN 'header_only' END AS reason FROM x)
SELECT path, CASE WHEN one_deep AND is_csv THEN regexp_extract(path, '^flows/([^/]+)/([^/]+)$', 1) END AS family,
       CASE WHEN one_deep AND is_csv THEN regexp_extract(path, '^flows/([^/]+)/([^/]+)$', 2) END AS sample,
       reason IS NULL AS selected, reason FROM y
