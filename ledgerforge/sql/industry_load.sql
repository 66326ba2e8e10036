-- Industry code table with trailing spaces removed.
select rtrim(in_id) as in_id, rtrim(in_name) as in_name, rtrim(in_sc_id) as in_sc_id from industries
