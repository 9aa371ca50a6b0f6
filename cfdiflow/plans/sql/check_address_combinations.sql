-- Each Mexican partner's (state, zip, municipality, locality) checked against
-- the loaded zip lines that agree with every key the partner has set.
WITH states(code) AS (SELECT unnest(string_split(
    'AGU BCN BCS CAM CHP CHH CMX COA COL DUR GUA GRO HID JAL MEX MIC MOR NAY NLE OAX PUE QUE ROO SLP SIN SON TAB TAM TLA VER YUC ZAC', ' '))),
f AS (SELECT catalog, line_no, string_split(line, '|') AS p
      FROM (SELECT DISTINCT catalog, line_no, line FROM catalog_lines
            WHERE catalog IN ('municipality', 'locality', 'colony', 'zip') AND line_no > 1)),
divisions AS (SELECT catalog, line_no, p[1] AS state_code, p[2] AS code, p[3] AS name,
                     p[1] IN (SELECT code FROM states) AS ok
              FROM f WHERE catalog IN ('municipality', 'locality')),
counts AS (SELECT catalog, state_code, code, count(*) AS n FROM divisions WHERE ok GROUP BY ALL),
zips AS (SELECT line_no, p[1] AS zipcode, p[2] AS state_code, p[3] AS municipality_code, p[4] AS locality_code
         FROM f WHERE catalog = 'zip'),
installed AS (
    SELECT catalog, CAST(line_no AS INTEGER) AS line_no, state_code, code, name, CAST(NULL AS VARCHAR) AS zipcode,
           CAST(NULL AS VARCHAR) AS municipality_code, CAST(NULL AS VARCHAR) AS locality_code, true AS active,
           CASE WHEN ok THEN 'loaded' ELSE 'rejected' END AS status
    FROM divisions
    UNION ALL
    SELECT 'colony', CAST(line_no AS INTEGER), NULL, p[2], p[4], p[3], NULL, NULL, true,
           CASE WHEN p[1] = 'MEX' THEN 'loaded' ELSE 'rejected' END
    FROM f WHERE catalog = 'colony'
    UNION ALL
    SELECT 'zip', CAST(z.line_no AS INTEGER), z.state_code, NULL, NULL, z.zipcode,
           CASE WHEN m.n = 1 THEN z.municipality_code END, CASE WHEN l.n = 1 THEN z.locality_code END, true,
           CASE WHEN z.state_code IN (SELECT code FROM states) AND COALESCE(m.n, 0) <= 1 AND COALESCE(l.n, 0) <= 1
                THEN 'loaded' ELSE 'rejected' END
    FROM zips z
    LEFT JOIN counts m ON m.catalog = 'municipality' AND m.state_code = z.state_code AND m.code = z.municipality_code
    LEFT JOIN counts l ON l.catalog = 'locality' AND l.state_code = z.state_code AND l.code = z.locality_code),
z AS (SELECT * FROM installed WHERE catalog = 'zip' AND status = 'loaded'),
p AS (SELECT partner_id, NULLIF(state_code, '') AS state_code, NULLIF(zip, '') AS zipcode,
             NULLIF(municipality_code, '') AS municipality_code, NULLIF(locality_code, '') AS locality_code
      FROM partners WHERE country_code = 'MEX')
SELECT p.partner_id, count(z.line_no) > 0 AS valid,
       CASE WHEN count(z.state_code) = 1 THEN max(z.state_code) END AS filled_state,
       CASE WHEN count(z.municipality_code) = 1 THEN max(z.municipality_code) END AS filled_municipality,
       CASE WHEN count(z.locality_code) = 1 THEN max(z.locality_code) END AS filled_locality
FROM p
LEFT JOIN z ON (p.state_code IS NULL OR z.state_code = p.state_code)
           AND (p.zipcode IS NULL OR z.zipcode = p.zipcode)
           AND (p.municipality_code IS NULL OR z.municipality_code = p.municipality_code)
           AND (p.locality_code IS NULL OR z.locality_code = p.locality_code)
GROUP BY p.partner_id
