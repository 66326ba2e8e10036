-- The flat view of the actions, values unchanged, with group-presence flags.
select action_type, action_ts, c_id, c_tax_id, c_gndr, c_tier, c_dob,
  name.c_l_name as c_l_name,
  name.c_f_name as c_f_name,
  name.c_m_name as c_m_name,
  address.c_adline1 as c_adline1,
  address.c_adline2 as c_adline2,
  address.c_zipcode as c_zipcode,
  address.c_city as c_city,
  address.c_state_prov as c_state_prov,
  address.c_ctry as c_ctry,
  contact_info.c_prim_email as c_prim_email,
  contact_info.c_alt_email as c_alt_email,
  contact_info.c_phone_1.c_ctry_code as c_phone_1_ctry_code,
  contact_info.c_phone_1.c_area_code as c_phone_1_area_code,
  contact_info.c_phone_1.c_local as c_phone_1_local,
  contact_info.c_phone_1.c_ext as c_phone_1_ext,
  contact_info.c_phone_2.c_ctry_code as c_phone_2_ctry_code,
  contact_info.c_phone_2.c_area_code as c_phone_2_area_code,
  contact_info.c_phone_2.c_local as c_phone_2_local,
  contact_info.c_phone_2.c_ext as c_phone_2_ext,
  contact_info.c_phone_3.c_ctry_code as c_phone_3_ctry_code,
  contact_info.c_phone_3.c_area_code as c_phone_3_area_code,
  contact_info.c_phone_3.c_local as c_phone_3_local,
  contact_info.c_phone_3.c_ext as c_phone_3_ext,
  tax_info.c_lcl_tx_id as c_lcl_tx_id,
  tax_info.c_nat_tx_id as c_nat_tx_id,
  ca_id, ca_tax_st, ca_b_id, ca_name,
  name is not null as has_name, address is not null as has_address,
  contact_info is not null as has_contact_info, tax_info is not null as has_tax_info,
  contact_info is not null and contact_info.c_phone_1 is not null as has_phone_1,
  contact_info is not null and contact_info.c_phone_2 is not null as has_phone_2,
  contact_info is not null and contact_info.c_phone_3 is not null as has_phone_3
from customer_actions
