-- Security dimension as first loaded: records paired with companies dated on or before them.
with cmp as (
  select file_name, try_strptime(substring(s, 1, 15), '%Y%m%d-%H%M%S') as pts,
    nullif(rtrim(substring(s, 19, 60)), '') as company_name,
    try_cast(trim(substring(s, 79, 10)) as bigint) as cik,
    nullif(rtrim(substring(s, 89, 4)), '') as status,
    nullif(rtrim(substring(s, 93, 2)), '') as industry_id,
    nullif(rtrim(substring(s, 95, 4)), '') as sprating,
    case when regexp_matches(trim(substring(s, 99, 8)), '^[0-9]{8}$') then try_strptime(trim(substring(s, 99, 8)), '%Y%m%d')::date end as founding_date,
    nullif(rtrim(substring(s, 107, 80)), '') as addr_line1,
    nullif(rtrim(substring(s, 187, 80)), '') as addr_line2,
    nullif(rtrim(substring(s, 267, 12)), '') as postal_code,
    nullif(rtrim(substring(s, 279, 25)), '') as city,
    nullif(rtrim(substring(s, 304, 20)), '') as state_province,
    nullif(rtrim(substring(s, 324, 24)), '') as country,
    nullif(rtrim(substring(s, 348, 46)), '') as ceo_name,
    nullif(rtrim(substring(s, 394, 150)), '') as description
  from (select file_name, rpad(line, 543, ' ') as s from finwire_records
        where substring(line, 16, 3) = 'CMP')
),
dco_rows as (
  select cik as companyid, status, nullif(trim(company_name), '') as name, industry_id as industry,
    nullif(trim(sprating), '') as sprating,
    not coalesce(starts_with(nullif(trim(sprating), ''), 'A') or starts_with(nullif(trim(sprating), ''), 'BBB'), false) as islowgrade,
    nullif(trim(ceo_name), '') as ceo, nullif(trim(addr_line1), '') as addressline1, nullif(trim(addr_line2), '') as addressline2,
    nullif(trim(postal_code), '') as postalcode, nullif(trim(city), '') as city, nullif(trim(state_province), '') as stateprov,
    nullif(trim(country), '') as country, nullif(trim(description), '') as description, founding_date as foundingdate,
    true as iscurrent, 1 as batchid, cast(pts as date) as effectivedate,
    date '9999-12-31' as enddate, pts as _pts
  from cmp
  where status in ('ACTV', 'CMPT', 'CNCL', 'PNDG', 'SBMT', 'INAC')
    and industry_id in (select rtrim(in_id) from industries)
),
dco as (
  select row_number() over (order by companyid nulls first, _pts nulls first, status nulls first,
      name nulls first, industry nulls first, sprating nulls first, islowgrade nulls first,
      ceo nulls first, addressline1 nulls first, addressline2 nulls first, postalcode nulls first,
      city nulls first, stateprov nulls first, country nulls first, description nulls first,
      foundingdate nulls first, iscurrent nulls first, batchid nulls first,
      effectivedate nulls first, enddate nulls first)::bigint as sk_companyid, *
  from dco_rows
),
sec as (
  select file_name, try_strptime(substring(s, 1, 15), '%Y%m%d-%H%M%S') as pts,
    nullif(rtrim(substring(s, 19, 15)), '') as symbol,
    nullif(rtrim(substring(s, 34, 6)), '') as issue_type,
    nullif(rtrim(substring(s, 40, 4)), '') as status,
    nullif(rtrim(substring(s, 44, 70)), '') as name,
    nullif(rtrim(substring(s, 114, 6)), '') as ex_id,
    try_cast(trim(substring(s, 120, 13)) as bigint) as sh_out,
    case when regexp_matches(trim(substring(s, 133, 8)), '^[0-9]{8}$') then try_strptime(trim(substring(s, 133, 8)), '%Y%m%d')::date end as first_trade_date,
    case when regexp_matches(trim(substring(s, 141, 8)), '^[0-9]{8}$') then try_strptime(trim(substring(s, 141, 8)), '%Y%m%d')::date end as first_trade_exchg,
    try_cast(trim(substring(s, 149, 12)) as decimal(10,2)) as dividend,
    nullif(rtrim(substring(s, 161, 60)), '') as co_name_or_cik
  from (select file_name, rpad(line, 220, ' ') as s from finwire_records
        where substring(line, 16, 3) = 'SEC')
),
st(code, sname) as (values ('ACTV', 'Active'), ('CMPT', 'Completed'), ('CNCL', 'Canceled'),
  ('PNDG', 'Pending'), ('SBMT', 'Submitted'), ('INAC', 'Inactive')),
pairs as (
  select s.*, d.sk_companyid, d.companyid, d.effectivedate as co_eff, 'id' as how
  from sec s join dco d on cast(d.companyid as varchar) = s.co_name_or_cik
  where regexp_matches(s.co_name_or_cik, '^[0-9]*$')
  union all
  select s.*, d.sk_companyid, d.companyid, d.effectivedate as co_eff, 'name' as how
  from sec s join dco d on d.name = s.co_name_or_cik
  where not regexp_matches(s.co_name_or_cik, '^[0-9]*$')
),
b as (
  select p.symbol, p.issue_type as issue, st.sname as status, p.name, p.ex_id as exchangeid,
    p.sk_companyid, p.companyid, p.sh_out as sharesoutstanding, p.first_trade_date as firsttrade,
    p.first_trade_exchg as firsttradeonexchange, p.dividend, p.pts
  from pairs p join st on st.code = p.status
  where p.co_eff <= cast(p.pts as date)
),
k as (
  select row_number() over (order by symbol nulls first, pts nulls first, sk_companyid nulls first,
      issue nulls first, status nulls first, name nulls first, exchangeid nulls first,
      sharesoutstanding nulls first, firsttrade nulls first, firsttradeonexchange nulls first,
      dividend nulls first)::bigint as sk_securityid, *
  from b
),
v as (select k.*, lead(cast(pts as date)) over (partition by symbol order by sk_securityid) as nxt from k)
select sk_securityid, symbol, issue, status, name, exchangeid, sk_companyid, companyid,
  sharesoutstanding, firsttrade, firsttradeonexchange, dividend, nxt is null as iscurrent,
  1 as batchid, cast(pts as date) as effectivedate, coalesce(nxt, date '9999-12-31') as enddate
from v
