-- Company dimension as first loaded, with dense keys in column order.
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
)
select sk_companyid, companyid, status, name, industry, sprating, islowgrade, ceo, addressline1,
  addressline2, postalcode, city, stateprov, country, description, foundingdate, iscurrent,
  batchid, effectivedate, enddate
from dco
