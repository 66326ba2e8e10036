-- Account versions from openings, updates, closures and owner inactivations.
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
o as (
  select ca_id, arg_min(c_id, (ts, c_id)) as owner, min(ts) as opened
  from flat where t in ('NEW', 'ADDACCT') and ca_id is not null group by ca_id
),
ev as (
  select f.ca_id, f.ts, f.t,
    case when f.t <> 'CLOSEACCT' then f.c_id end as c_id,
    case when f.t <> 'CLOSEACCT' then f.ca_b_id end as ca_b_id,
    case when f.t <> 'CLOSEACCT' then f.ca_name end as ca_name,
    case when f.t <> 'CLOSEACCT' then f.ca_tax_st end as ca_tax_st
  from flat f where f.t in ('NEW', 'ADDACCT', 'UPDACCT', 'CLOSEACCT') and f.ca_id is not null
  union all
  select distinct o.ca_id, i.ts, 'INACT', null, null, null, null
  from (select distinct c_id, ts from flat where t = 'INACT') i join o on o.owner = i.c_id
),
e as (select ev.* from ev join o using (ca_id) where ev.ts >= o.opened),
c as (
  select distinct ca_id, ts,
    last_value(c_id ignore nulls) over w as c_id,
    last_value(ca_b_id ignore nulls) over w as ca_b_id,
    last_value(ca_name ignore nulls) over w as ca_name,
    last_value(ca_tax_st ignore nulls) over w as ca_tax_st,
    max(case when t in ('CLOSEACCT', 'INACT') then 1 else 0 end) over w as closed
  from e
  window w as (partition by ca_id order by ts range between unbounded preceding and current row)
),
v as (select c.*, lead(cast(ts as date)) over (partition by ca_id order by ts) as nxt from c),
av as (
  select ca_id as accountid, ts as effective_ts, c_id as customerid, ca_b_id as brokerid,
    ca_name as accountdesc, try_cast(trim(ca_tax_st) as int) as taxstatus,
    case when closed = 1 then 'INACTIVE' else 'ACTIVE' end as status,
    nxt is null as iscurrent, cast(ts as date) as effectivedate,
    coalesce(nxt, date '9999-12-31') as enddate
  from v
)
select * from av
