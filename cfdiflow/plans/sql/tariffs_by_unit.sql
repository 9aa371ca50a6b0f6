-- Tariff fractions counted per customs unit code.
SELECT split_part(line, '|', 1) AS customs_uom_code, count(*) AS fractions
FROM (SELECT DISTINCT line_no, line FROM catalog_lines WHERE catalog = 'tariff_fraction' AND line_no > 1)
GROUP BY 1
