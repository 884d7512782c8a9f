-- The airports that a load adds.
SELECT member_key AS airport_key, spelling AS airport_code FROM members WHERE dim_name = 'airport'
