-- Length and role-domain violations of the party table.
SELECT duns, 'length:duns' AS reason FROM party_registry WHERE length(duns) > 20
UNION ALL SELECT duns, 'length:name' FROM party_registry WHERE length(name) > 200
UNION ALL SELECT duns, 'domain:party_type' FROM party_registry
          WHERE party_type IS NOT NULL AND party_type NOT IN ('supplier', 'buyer')
