-- The packets whose line is one JSON object. DuckDB also takes trailing commas and other
-- spellings of NaN and infinity, so the text outside strings and numbers is checked for those.
WITH outlined AS (
    SELECT *, regexp_replace(line, '"(?:[^"\\]|\\.)*"', '0', 'g') AS outline
    FROM packets
    WHERE json_valid(line)
)
SELECT seq, ts_ing, line
FROM outlined
WHERE regexp_matches(outline, '^\s*\{')
  AND NOT regexp_matches(outline, ',\s*[\]}]|-NaN')
  AND NOT regexp_matches(
      regexp_replace(outline, 'true|false|null|NaN|Infinity|\d[eE]', '', 'g'), '[A-Za-z]'
  )
