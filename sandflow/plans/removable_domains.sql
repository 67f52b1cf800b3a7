-- Ranking entries with a domain that no keep pattern matches anywhere.
SELECT rank, domain FROM domain_ranking r
WHERE domain IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM keep_patterns k WHERE regexp_matches(r.domain, k.pattern))
