-- Address keys of each company's own partner row.
SELECT c.company_id, p.locality_code, p.colony_code, p.municipality_code, p.state_code, p.zip
FROM companies c LEFT JOIN partners p ON p.partner_id = c.partner_id
