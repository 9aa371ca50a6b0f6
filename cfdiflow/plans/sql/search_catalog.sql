-- Colonies matching municipality-name prefixes, up to 100 per term.
WITH terms AS (SELECT DISTINCT substr(split_part(line, '|', 3), 1, 4) AS term
               FROM catalog_lines WHERE catalog = 'municipality' AND line_no > 1),
c AS (SELECT DISTINCT line_no, split_part(line, '|', 2) AS code, split_part(line, '|', 3) AS zipcode,
             split_part(line, '|', 4) AS name
      FROM catalog_lines WHERE catalog = 'colony' AND line_no > 1),
m AS (SELECT t.term, c.*, row_number() OVER (PARTITION BY t.term ORDER BY c.name, c.line_no) AS rank
      FROM terms t JOIN c ON contains(lower(c.name), lower(t.term)) OR contains(lower(c.code), lower(t.term))
                              OR c.zipcode = t.term)
SELECT term, CAST(rank AS INTEGER) AS rank, line_no, code || ' ' || name || ' (CP ' || zipcode || ')' AS label
FROM m WHERE rank <= 100
