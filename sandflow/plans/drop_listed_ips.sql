-- Flows with no listed address at either end.
SELECT * FROM flow_records
WHERE src_ip NOT IN (SELECT ip FROM ip_blocklist WHERE ip IS NOT NULL)
  AND dst_ip NOT IN (SELECT ip FROM ip_blocklist WHERE ip IS NOT NULL)
