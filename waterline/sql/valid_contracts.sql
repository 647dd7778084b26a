-- Contracts whose device and occupancy ranges hold on 2024-03-01.
SELECT equipmentnumber, register, businesspartnernumber, contractaccount, utilitiescontract,
       regionalstructuregrouping, devicelocation, utilitiesmoveindate, utilitiesmoveoutdate
FROM contracts
WHERE devicevaliditystartdate <= DATE '2024-03-01' AND devicevalidityenddate >= DATE '2024-03-01'
  AND utilitiesmoveindate <= DATE '2024-03-01' AND utilitiesmoveoutdate >= DATE '2024-03-01'
