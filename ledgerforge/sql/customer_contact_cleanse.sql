-- Cleaned contact fields of each distinct NEW action.
with flat as (
  select distinct action_type as t, action_ts as ts, c_id,
    nullif(nullif(c_tax_id, ''), 'None') as c_tax_id, nullif(nullif(c_gndr, ''), 'None') as c_gndr, nullif(nullif(c_tier, ''), 'None') as c_tier, c_dob,
    nullif(nullif(name.c_l_name, ''), 'None') as c_l_name, nullif(nullif(name.c_f_name, ''), 'None') as c_f_name, nullif(nullif(name.c_m_name, ''), 'None') as c_m_name,
    nullif(nullif(address.c_adline1, ''), 'None') as c_adline1, nullif(nullif(address.c_adline2, ''), 'None') as c_adline2,
    nullif(nullif(address.c_zipcode, ''), 'None') as c_zipcode, nullif(nullif(address.c_city, ''), 'None') as c_city,
    nullif(nullif(address.c_state_prov, ''), 'None') as c_state_prov, nullif(nullif(address.c_ctry, ''), 'None') as c_ctry,
    nullif(nullif(contact_info.c_prim_email, ''), 'None') as c_prim_email, nullif(nullif(contact_info.c_alt_email, ''), 'None') as c_alt_email,
    nullif(nullif(contact_info.c_phone_1.c_ctry_code, ''), 'None') as p1c, nullif(nullif(contact_info.c_phone_1.c_area_code, ''), 'None') as p1a,
    nullif(nullif(contact_info.c_phone_1.c_local, ''), 'None') as p1l, nullif(nullif(contact_info.c_phone_1.c_ext, ''), 'None') as p1x,
    nullif(nullif(contact_info.c_phone_2.c_ctry_code, ''), 'None') as p2c, nullif(nullif(contact_info.c_phone_2.c_area_code, ''), 'None') as p2a,
    nullif(nullif(contact_info.c_phone_2.c_local, ''), 'None') as p2l, nullif(nullif(contact_info.c_phone_2.c_ext, ''), 'None') as p2x,
    nullif(nullif(contact_info.c_phone_3.c_ctry_code, ''), 'None') as p3c, nullif(nullif(contact_info.c_phone_3.c_area_code, ''), 'None') as p3a,
    nullif(nullif(contact_info.c_phone_3.c_local, ''), 'None') as p3l, nullif(nullif(contact_info.c_phone_3.c_ext, ''), 'None') as p3x,
    nullif(nullif(tax_info.c_lcl_tx_id, ''), 'None') as c_lcl_tx_id, nullif(nullif(tax_info.c_nat_tx_id, ''), 'None') as c_nat_tx_id,
    ca_id, nullif(nullif(ca_tax_st, ''), 'None') as ca_tax_st, ca_b_id, nullif(nullif(ca_name, ''), 'None') as ca_name
  from customer_actions
)
select c_id as customerid, ts as actionts, trim(c_tax_id) as taxid,
  case when c_gndr in ('m', 'f') then upper(c_gndr) else 'U' end as gender,
  trim(c_prim_email) as email1, trim(c_alt_email) as email2,
  case when p1x is not null then (case when p1c is not null and p1a is not null and p1l is not null then '+' || p1c || ' (' || p1a || ') ' || p1l when p1c is null and p1a is not null and p1l is not null then '(' || p1a || ') ' || p1l when p1c is null and p1a is null and p1l is not null then p1l end) || p1x else (case when p1c is not null and p1a is not null and p1l is not null then '+' || p1c || ' (' || p1a || ') ' || p1l when p1c is null and p1a is not null and p1l is not null then '(' || p1a || ') ' || p1l when p1c is null and p1a is null and p1l is not null then p1l end) end as phone1,
  case when p2x is not null then (case when p2c is not null and p2a is not null and p2l is not null then '+' || p2c || ' (' || p2a || ') ' || p2l when p2c is null and p2a is not null and p2l is not null then '(' || p2a || ') ' || p2l when p2c is null and p2a is null and p2l is not null then p2l end) || p2x else (case when p2c is not null and p2a is not null and p2l is not null then '+' || p2c || ' (' || p2a || ') ' || p2l when p2c is null and p2a is not null and p2l is not null then '(' || p2a || ') ' || p2l when p2c is null and p2a is null and p2l is not null then p2l end) end as phone2,
  case when p3x is not null then (case when p3c is not null and p3a is not null and p3l is not null then '+' || p3c || ' (' || p3a || ') ' || p3l when p3c is null and p3a is not null and p3l is not null then '(' || p3a || ') ' || p3l when p3c is null and p3a is null and p3l is not null then p3l end) || p3x else (case when p3c is not null and p3a is not null and p3l is not null then '+' || p3c || ' (' || p3a || ') ' || p3l when p3c is null and p3a is not null and p3l is not null then '(' || p3a || ') ' || p3l when p3c is null and p3a is null and p3l is not null then p3l end) end as phone3
from flat where t = 'NEW'
