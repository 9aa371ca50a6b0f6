-- Tariff fractions whose name contains 'acero' in any case, or whose code is exactly 'acero'.
SELECT DISTINCT line_no, split_part(line, '|', 2) AS code, split_part(line, '|', 3) AS name
FROM catalog_lines
WHERE catalog = 'tariff_fraction' AND line_no > 1
  AND (contains(lower(split_part(line, '|', 3)), 'acero') OR split_part(line, '|', 2) = 'acero')
