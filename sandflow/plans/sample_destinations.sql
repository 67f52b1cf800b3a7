-- Distinct destinations of each sample.
SELECT DISTINCT family, sample, dst_ip FROM flow_records
