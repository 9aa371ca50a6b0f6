-- Municipalities and localities with the state resolved among the 32 Mexican states.
WITH states(code) AS (SELECT unnest(string_split(
    'AGU BCN BCS CAM CHP CHH CMX COA COL DUR GUA GRO HID JAL MEX MIC MOR NAY NLE OAX PUE QUE ROO SLP SIN SON TAB TAM TLA VER YUC ZAC', ' '))),
rows AS (SELECT DISTINCT catalog, line_no, line FROM catalog_lines
         WHERE catalog IN ('municipality', 'locality') AND line_no > 1)
SELECT r.catalog, r.line_no, split_part(r.line, '|', 1) AS state_code, split_part(r.line, '|', 2) AS code,
       split_part(r.line, '|', 3) AS name, s.code AS state, true AS active, s.code IS NULL AS rejected
FROM rows r LEFT JOIN states s ON s.code = split_part(r.line, '|', 1)
