-- Each distinct name with its suffix removed, and with the original tool's character stripping.
SELECT DISTINCT dns_name, regexp_replace(dns_name, '\.in-addr\.arpa$', '') AS normalized,
       rtrim(dns_name, '.in-addr.arpa') AS compat
FROM flow_records WHERE dns_name IS NOT NULL
