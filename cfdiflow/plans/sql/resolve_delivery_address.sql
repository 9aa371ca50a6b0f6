-- Lowest active direct child of type delivery, else the partner itself.
SELECT p.partner_id,
       COALESCE((SELECT min(c.partner_id) FROM partners c
                 WHERE c.parent_id = p.partner_id AND c.active AND c.address_type = 'delivery'),
                p.partner_id) AS shipping_id
FROM partners p
