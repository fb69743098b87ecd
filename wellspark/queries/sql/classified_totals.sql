-- Adds the gas-oil ratio and the well type to a table named totals.
SELECT
    *,
    gas_prod / oil_prod AS gor,
    CASE WHEN boe_prod = 0 THEN 'Inactive'
         WHEN oil_prod = 0 AND gas_prod > 0 THEN 'Coal Bed Methane'
         WHEN gor <= 0.3 THEN 'Heavy Oil'
         WHEN gor <= 100 THEN 'Light Oil'
         WHEN gor <= 1000 THEN 'Wet Gas'
         ELSE 'Dry Gas' END AS well_type
FROM totals
