-- Active meters whose partner or account isn't that of the contract valid on 2024-03-01.
SELECT m.meter_id, m.register, m.business_partner_number, m.connection_contract_number, c.businesspartnernumber, c.contractaccount
FROM meters m JOIN {{valid_contracts}} c ON ltrim(c.equipmentnumber, '0') = m.meter_id AND c.register = m.register
WHERE m.isactive = 'Yes' AND (m.business_partner_number IS DISTINCT FROM c.businesspartnernumber
                              OR m.connection_contract_number IS DISTINCT FROM CAST(c.contractaccount AS VARCHAR))
