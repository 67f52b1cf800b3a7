-- Every flow, marked when its name equals a removable popular domain.
WITH removable AS (
  SELECT DISTINCT domain FROM domain_ranking r
  WHERE domain IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM keep_patterns k WHERE regexp_matches(r.domain, k.pattern)))
SELECT *, coalesce(dns_name IN (SELECT domain FROM removable), false) AS removed FROM flow_records
