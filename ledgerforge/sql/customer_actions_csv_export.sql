-- The flattened actions as text, as read back from the CSV files.
with f as (
select action_type as actiontype, action_ts as actionts, c_id,
  nullif(nullif(c_tax_id, ''), 'None') as c_tax_id, nullif(nullif(c_gndr, ''), 'None') as c_gndr,
  nullif(nullif(c_tier, ''), 'None') as c_tier, c_dob,
  nullif(nullif(name.c_l_name, ''), 'None') as c_l_name,
  nullif(nullif(name.c_f_name, ''), 'None') as c_f_name,
  nullif(nullif(name.c_m_name, ''), 'None') as c_m_name,
  nullif(nullif(address.c_adline1, ''), 'None') as c_adline1,
  nullif(nullif(address.c_adline2, ''), 'None') as c_adline2,
  nullif(nullif(address.c_zipcode, ''), 'None') as c_zipcode,
  nullif(nullif(address.c_city, ''), 'None') as c_city,
  nullif(nullif(address.c_state_prov, ''), 'None') as c_state_prov,
  nullif(nullif(address.c_ctry, ''), 'None') as c_ctry,
  nullif(nullif(contact_info.c_prim_email, ''), 'None') as c_prim_email,
  nullif(nullif(contact_info.c_alt_email, ''), 'None') as c_alt_email,
  nullif(nullif(contact_info.c_phone_1.c_ctry_code, ''), 'None') as c_phone_1_ctry_code,
  nullif(nullif(contact_info.c_phone_1.c_area_code, ''), 'None') as c_phone_1_area_code,
  nullif(nullif(contact_info.c_phone_1.c_local, ''), 'None') as c_phone_1_local,
  nullif(nullif(contact_info.c_phone_1.c_ext, ''), 'None') as c_phone_1_ext,
  nullif(nullif(contact_info.c_phone_2.c_ctry_code, ''), 'None') as c_phone_2_ctry_code,
  nullif(nullif(contact_info.c_phone_2.c_area_code, ''), 'None') as c_phone_2_area_code,
  nullif(nullif(contact_info.c_phone_2.c_local, ''), 'None') as c_phone_2_local,
  nullif(nullif(contact_info.c_phone_2.c_ext, ''), 'None') as c_phone_2_ext,
  nullif(nullif(contact_info.c_phone_3.c_ctry_code, ''), 'None') as c_phone_3_ctry_code,
  nullif(nullif(contact_info.c_phone_3.c_area_code, ''), 'None') as c_phone_3_area_code,
  nullif(nullif(contact_info.c_phone_3.c_local, ''), 'None') as c_phone_3_local,
  nullif(nullif(contact_info.c_phone_3.c_ext, ''), 'None') as c_phone_3_ext,
  nullif(nullif(tax_info.c_lcl_tx_id, ''), 'None') as c_lcl_tx_id,
  nullif(nullif(tax_info.c_nat_tx_id, ''), 'None') as c_nat_tx_id,
  ca_id, nullif(nullif(ca_tax_st, ''), 'None') as ca_tax_st, ca_b_id,
  nullif(nullif(ca_name, ''), 'None') as ca_name
from customer_actions
)
select actiontype, strftime(actionts, '%Y-%m-%d %H:%M:%S') as actionts, cast(c_id as varchar) as c_id,
  c_tax_id, c_gndr, c_tier, strftime(c_dob, '%Y-%m-%d') as c_dob, c_l_name, c_f_name, c_m_name,
  c_adline1, c_adline2, c_zipcode, c_city, c_state_prov, c_ctry, c_prim_email, c_alt_email,
  c_phone_1_ctry_code, c_phone_1_area_code, c_phone_1_local, c_phone_1_ext,
  c_phone_2_ctry_code, c_phone_2_area_code, c_phone_2_local, c_phone_2_ext,
  c_phone_3_ctry_code, c_phone_3_area_code, c_phone_3_local, c_phone_3_ext,
  c_lcl_tx_id, c_nat_tx_id, cast(ca_id as varchar) as ca_id, ca_tax_st,
  cast(ca_b_id as varchar) as ca_b_id, ca_name
from f
