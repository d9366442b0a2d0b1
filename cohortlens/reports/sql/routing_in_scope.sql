SELECT * FROM routing_dim rk WHERE (rk.client IN ('Vantora', 'Altiva') AND (rk.business_unit = 'Solutions'
        OR (rk.business_unit = 'Mobility' AND lower(rk.type) LIKE '%fl%' AND lower(rk.subclient) NOT LIKE '%mex%')))
