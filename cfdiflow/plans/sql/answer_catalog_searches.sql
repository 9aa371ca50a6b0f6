-- Up to 100 labelled entries per search, of the catalog that its kind names.
WITH l AS (SELECT DISTINCT catalog, line_no, string_split(line, '|') AS f FROM catalog_lines WHERE line_no > 1),
e AS (SELECT catalog AS kind, line_no AS id, f[2] AS code, f[3] AS name, NULL AS zipcode FROM l
      WHERE catalog IN ('municipality', 'locality', 'tariff_fraction')
      UNION ALL SELECT catalog, line_no, f[2], f[4], f[3] FROM l WHERE catalog = 'colony'
      UNION ALL SELECT 'customs_unit', uom_id, customs_code, name, NULL FROM units WHERE customs_code <> ''
      UNION ALL SELECT kind, record_id, code, name, NULL FROM master_records WHERE kind = 'incoterm' AND active),
m AS (SELECT s.search_id, e.*, row_number() OVER (PARTITION BY s.search_id ORDER BY
             CASE WHEN kind IN ('tariff_fraction', 'customs_unit') THEN code WHEN kind <> 'incoterm' THEN name END,
             CASE WHEN kind IN ('tariff_fraction', 'customs_unit') THEN name END, id) AS position
      FROM catalog_searches s JOIN e USING (kind)
      WHERE contains(lower(e.name), lower(s.text)) OR contains(lower(e.code), lower(s.text)) OR e.zipcode = s.text)
SELECT search_id, CAST(position AS INTEGER) AS position, CAST(id AS BIGINT) AS entry_id,
       code || CASE WHEN kind = 'incoterm' THEN ' - ' ELSE ' ' END || name
            || CASE WHEN kind = 'colony' THEN ' (CP ' || zipcode || ')' ELSE '' END AS label
FROM m WHERE position <= 100
