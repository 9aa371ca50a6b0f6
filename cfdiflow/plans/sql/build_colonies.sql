-- Colonies with the country resolved from the SAT country code.
SELECT DISTINCT line_no, split_part(line, '|', 2) AS code, split_part(line, '|', 3) AS zipcode,
       split_part(line, '|', 4) AS name,
       CASE WHEN split_part(line, '|', 1) = 'MEX' THEN 'MEX' END AS country, true AS active,
       split_part(line, '|', 1) <> 'MEX' AS rejected
FROM catalog_lines WHERE catalog = 'colony' AND line_no > 1
