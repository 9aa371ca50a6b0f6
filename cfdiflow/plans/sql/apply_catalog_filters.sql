-- Places and tariff fractions that pass each list filter.
WITH l AS (SELECT DISTINCT catalog, line_no, string_split(line, '|') AS f FROM catalog_lines WHERE line_no > 1),
e AS (SELECT catalog AS kind, line_no, f[2] AS code, f[3] AS name, NULL AS zipcode FROM l
      WHERE catalog IN ('municipality', 'locality', 'tariff_fraction')
      UNION ALL SELECT catalog, line_no, f[2], f[4], f[3] FROM l WHERE catalog = 'colony')
SELECT s.search_id, e.line_no, e.code, e.name
FROM catalog_searches s JOIN e USING (kind)
WHERE CASE s.field WHEN 'name' THEN contains(lower(e.name), lower(s.text)) OR (e.kind <> 'colony' AND e.code = s.text)
                   WHEN 'code' THEN e.code = s.text
                   WHEN 'zip' THEN e.zipcode = s.text END
