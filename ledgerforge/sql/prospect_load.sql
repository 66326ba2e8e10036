-- Prospects with run-date keys, customer flag and nameplate (upper-casing maps 'ß' to 'SS').
with k as (
  select distinct replace(upper(name.c_l_name), 'ẞ', 'SS') as k1, replace(upper(name.c_f_name), 'ẞ', 'SS') as k2,
    replace(upper(address.c_adline1), 'ẞ', 'SS') as k3, replace(upper(address.c_adline2), 'ẞ', 'SS') as k4, address.c_zipcode as k5
  from customer_actions where action_type = 'NEW'
)
select p.agencyid, p.lastname, p.firstname, p.middleinitial, p.gender, p.addressline1,
  p.addressline2, p.postalcode, p.city, p.state, p.country, p.phone, p.income, p.numbercars,
  p.numberchildren, p.maritalstatus, p.age, p.creditrating, p.ownorrentflag, p.employer,
  p.numbercreditcards, p.networth, 20170707 as sk_recorddateid, 20170707 as sk_updatedateid,
  exists (select 1 from k where k.k1 = replace(upper(p.lastname), 'ẞ', 'SS') and k.k2 = replace(upper(p.firstname), 'ẞ', 'SS')
          and k.k3 = replace(upper(p.addressline1), 'ẞ', 'SS') and k.k4 = replace(upper(p.addressline2), 'ẞ', 'SS')
          and k.k5 = p.postalcode) as iscustomer,
  case when coalesce(p.age > 45, false) then 'Boomer' when coalesce(p.networth > 1000000 or p.income > 200000, false) then 'HighValue' when coalesce(p.numberchildren > 3 or p.numbercreditcards > 5, false) then 'Expenses' when coalesce(p.income < 50000 or p.creditrating < 600 or p.networth < 100000, false) then 'MoneyAlert' when coalesce(p.numbercars > 3 or p.numbercreditcards > 7, false) then 'Spender' when coalesce(p.age < 25 and p.networth > 1000000, false) then 'Inherited' end as marketingnameplate, 1 as batchid
from prospects p
