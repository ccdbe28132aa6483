-- The top-level keys of each well-formed packet, each with its last value.
-- uses: packet_objects
SELECT p.seq, p.ts_ing, m.key, m.type, m.value ->> '$' AS text,
       CASE WHEN regexp_full_match(
           text, ' *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity) *', 'i'
       ) THEN try_cast(text AS DOUBLE) END AS number
FROM packet_objects p, json_each(CASE WHEN json_valid(p.line) THEN p.line END) m
QUALIFY row_number() OVER (PARTITION BY p.seq, m.key ORDER BY m.id DESC) = 1
