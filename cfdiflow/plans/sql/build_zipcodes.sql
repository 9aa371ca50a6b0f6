-- Zip codes with state, municipality and locality resolved by (state code, code).
WITH states(code) AS (SELECT unnest(string_split(
    'AGU BCN BCS CAM CHP CHH CMX COA COL DUR GUA GRO HID JAL MEX MIC MOR NAY NLE OAX PUE QUE ROO SLP SIN SON TAB TAM TLA VER YUC ZAC', ' '))),
z AS (SELECT DISTINCT line_no, line FROM catalog_lines WHERE catalog = 'zip' AND line_no > 1),
d AS (SELECT catalog, split_part(line, '|', 1) AS state_code, split_part(line, '|', 2) AS code,
             min(line_no) AS first_line
      FROM catalog_lines WHERE catalog IN ('municipality', 'locality') AND line_no > 1 GROUP BY 1, 2, 3)
SELECT z.line_no, split_part(z.line, '|', 1) AS zipcode, s.code AS state,
       CAST(m.first_line AS INTEGER) AS municipality_line, CAST(l.first_line AS INTEGER) AS locality_line,
       s.code IS NULL AS rejected
FROM z
LEFT JOIN states s ON s.code = split_part(z.line, '|', 2)
LEFT JOIN d m ON m.catalog = 'municipality' AND m.state_code = split_part(z.line, '|', 2)
             AND m.code = split_part(z.line, '|', 3) AND split_part(z.line, '|', 3) <> ''
LEFT JOIN d l ON l.catalog = 'locality' AND l.state_code = split_part(z.line, '|', 2)
             AND l.code = split_part(z.line, '|', 4) AND split_part(z.line, '|', 4) <> ''
