-- The members of an empty warehouse.
SELECT '' AS dim_name, 0::BIGINT AS member_key, '' AS spelling, '' AS folded WHERE FALSE
