-- The members that a load adds to the six one-column dimensions.
SELECT dim_name, member_key, spelling AS member_value
FROM members
WHERE dim_name NOT IN ('airline', 'airport', 'passenger', 'date')
