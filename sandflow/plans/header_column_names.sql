-- Position, type token and lower-cased column name of every header cell of every listed file.
WITH c AS (SELECT path, unnest(string_split(header, ',')) AS cell,
                  generate_subscripts(string_split(header, ','), 1) AS position
           FROM flow_files WHERE header IS NOT NULL),
t AS (SELECT path, position::INT AS position, trim(cell, ' ' || chr(9)) AS cell,
             regexp_split_to_array(trim(cell, ' ' || chr(9)), '\s+') AS tokens FROM c)
SELECT path, position,
       CASE WHEN cell <> '' AND len(tokens) >= 2 THEN tokens[1] END AS type_token,
       CASE WHEN cell = '' THEN NULL WHEN len(tokens) >= 2 THEN lower(tokens[2]) ELSE lower(tokens[1]) END AS column_name
FROM t
