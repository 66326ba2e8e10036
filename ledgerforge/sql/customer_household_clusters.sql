-- Households: connected customers sharing a street address or primary e-mail.
with recursive new as (
  select distinct c_id, nullif(nullif(address.c_adline1, ''), 'None') as a1, nullif(nullif(address.c_zipcode, ''), 'None') as z,
    nullif(nullif(contact_info.c_prim_email, ''), 'None') as em
  from customer_actions where action_type = 'NEW'
),
keys as (
  select c_id, 'a' || chr(1) || upper(trim(a1)) || chr(1) || upper(trim(z)) as k from new
  where a1 is not null and z is not null
  union select c_id, 'e' || chr(1) || lower(trim(em)) from new where em is not null
),
edges as (
  select distinct a.c_id as s, b.c_id as t from keys a join keys b on a.k = b.k
),
nodes as (select distinct c_id from new),
reach(s, t) as (
  select c_id, c_id from nodes
  union
  select r.s, e.t from reach r join edges e on e.s = r.t
),
comp as (select s as customerid, min(t) as household_id from reach group by s)
select customerid, household_id, count(*) over (partition by household_id) as household_size from comp
