-- Products with a model, sub-model or serial number but no brand.
SELECT product_id, model, sub_model, serial
FROM products
WHERE (brand IS NULL OR brand = '')
  AND ((model IS NOT NULL AND model <> '') OR (sub_model IS NOT NULL AND sub_model <> '')
       OR (serial IS NOT NULL AND serial <> ''))
