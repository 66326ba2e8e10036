-- Nameplates of matched customers under both rule orders.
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
),
cust as (
  select distinct c_id, replace(upper(trim(c_f_name)), 'ẞ', 'SS') as k0, replace(upper(trim(c_l_name)), 'ẞ', 'SS') as k1, replace(upper(trim(c_adline1)), 'ẞ', 'SS') as k2,
    replace(upper(trim(c_adline2)), 'ẞ', 'SS') as k3, replace(upper(trim(c_zipcode)), 'ẞ', 'SS') as k4
  from flat where t = 'NEW'
),
pairs as (
  select distinct p.agencyid, c.c_id as customerid
  from prospects p join cust c
    on replace(upper(trim(p.firstname)), 'ẞ', 'SS') is not distinct from c.k0 and replace(upper(trim(p.lastname)), 'ẞ', 'SS') is not distinct from c.k1
   and replace(upper(trim(p.addressline1)), 'ẞ', 'SS') is not distinct from c.k2 and replace(upper(trim(p.addressline2)), 'ẞ', 'SS') is not distinct from c.k3
   and replace(upper(trim(p.postalcode)), 'ẞ', 'SS') is not distinct from c.k4
)
select pairs.customerid, pairs.agencyid,
  case when coalesce(p.networth > 1000000 or p.income > 200000, false) then 'HighValue' when coalesce(p.numberchildren > 3 or p.numbercreditcards > 5, false) then 'Expenses' when coalesce(p.age > 45, false) then 'Boomer' when coalesce(p.income < 50000 or p.creditrating < 600 or p.networth < 100000, false) then 'MoneyAlert' when coalesce(p.numbercars > 3 or p.numbercreditcards > 7, false) then 'Spender' when coalesce(p.age < 25 and p.networth > 1000000, false) then 'Inherited' end as customer_nameplate,
  case when coalesce(p.age > 45, false) then 'Boomer' when coalesce(p.networth > 1000000 or p.income > 200000, false) then 'HighValue' when coalesce(p.numberchildren > 3 or p.numbercreditcards > 5, false) then 'Expenses' when coalesce(p.income < 50000 or p.creditrating < 600 or p.networth < 100000, false) then 'MoneyAlert' when coalesce(p.numbercars > 3 or p.numbercreditcards > 7, false) then 'Spender' when coalesce(p.age < 25 and p.networth > 1000000, false) then 'Inherited' end as prospect_nameplate
from pairs join prospects p using (agencyid)
