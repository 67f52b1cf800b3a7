-- Flows per family in seven bands of duration, empty bands included.
WITH bands(band, from_ms, to_ms) AS (VALUES (1, NULL::BIGINT, 0::BIGINT), (2, 0, 100), (3, 100, 1000), (4, 1000, 10000),
                                            (5, 10000, 65000), (6, 65000, 300000), (7, 300000, NULL)),
d AS (SELECT family, epoch_us(time_last) - epoch_us(time_first) AS us FROM flow_records WHERE time_last IS NOT NULL)
SELECT f.family, band, from_ms, to_ms, count(d.us) AS flows
FROM (SELECT DISTINCT family FROM d) f CROSS JOIN bands
LEFT JOIN d ON d.family = f.family AND (from_ms IS NULL OR us >= from_ms * 1000) AND (to_ms IS NULL OR us < to_ms * 1000)
GROUP BY ALL
