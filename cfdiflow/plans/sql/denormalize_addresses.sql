-- Colony and locality names copied onto partner addresses; Mexico flagged.
WITH c AS (SELECT split_part(line, '|', 2) AS code, arg_min(split_part(line, '|', 4), line_no) AS name,
                  arg_min(split_part(line, '|', 3), line_no) AS zipcode
           FROM catalog_lines WHERE catalog = 'colony' AND line_no > 1 GROUP BY 1),
l AS (SELECT split_part(line, '|', 1) AS state_code, split_part(line, '|', 2) AS code,
             arg_min(split_part(line, '|', 3), line_no) AS name
      FROM catalog_lines WHERE catalog = 'locality' AND line_no > 1 GROUP BY 1, 2)
SELECT p.partner_id, c.name AS colony_name, l.name AS locality_name,
       CASE WHEN c.code IS NOT NULL THEN c.zipcode ELSE p.zip END AS zip,
       COALESCE(p.country_code = 'MEX', false) AS in_mexico
FROM partners p
LEFT JOIN c ON c.code = p.colony_code
LEFT JOIN l ON l.state_code = p.state_code AND l.code = p.locality_code
