-- Filings paired with company rows of exactly the same name.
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
fin_l as (
  select file_name, rpad(line, 246, ' ') as s from finwire_records where substring(line, 16, 3) = 'FIN'
), fin_p as (
  select file_name,
    try_strptime(substring(s, 1, 15), '%Y%m%d-%H%M%S') as pts,
    try_cast(trim(substring(s, 19, 4)) as int) as year,
    try_cast(trim(substring(s, 23, 1)) as int) as quarter,
    case when regexp_matches(trim(substring(s, 24, 8)), '^[0-9]{8}$')
         then try_strptime(trim(substring(s, 24, 8)), '%Y%m%d')::date end as qtr_start_date,
    case when regexp_matches(trim(substring(s, 32, 8)), '^[0-9]{8}$')
         then try_strptime(trim(substring(s, 32, 8)), '%Y%m%d')::date end as posting_date,
    try_cast(trim(substring(s, 40, 17)) as decimal(15,2)) as revenue,
    try_cast(trim(substring(s, 57, 17)) as decimal(15,2)) as earnings,
    try_cast(trim(substring(s, 74, 12)) as decimal(10,2)) as eps,
    try_cast(trim(substring(s, 86, 12)) as decimal(10,2)) as diluted_eps,
    try_cast(trim(substring(s, 98, 12)) as decimal(10,2)) as margin,
    try_cast(trim(substring(s, 110, 17)) as decimal(15,2)) as inventory,
    try_cast(trim(substring(s, 127, 17)) as decimal(15,2)) as assets,
    try_cast(trim(substring(s, 144, 17)) as decimal(15,2)) as liabilities,
    try_cast(trim(substring(s, 161, 13)) as bigint) as sh_out,
    try_cast(trim(substring(s, 174, 13)) as bigint) as diluted_sh_out,
    rtrim(substring(s, 187, 60)) as co_name_or_cik
  from fin_l
),
fin as (select * from fin_p
where pts is not null and year is not null and quarter is not null and qtr_start_date is not null
  and posting_date is not null and revenue is not null and earnings is not null and eps is not null
  and diluted_eps is not null and margin is not null and inventory is not null and assets is not null
  and liabilities is not null and sh_out is not null and diluted_sh_out is not null)
select d.sk_companyid, d.companyid, f.year as fi_year, f.quarter as fi_qtr,
  f.qtr_start_date as fi_qtr_start_date, f.revenue as fi_revenue, f.earnings as fi_net_earn,
  f.eps as fi_basic_eps, f.diluted_eps as fi_dilut_eps, f.margin as fi_margin,
  f.inventory as fi_inventory, f.assets as fi_assets, f.liabilities as fi_liability,
  f.sh_out as fi_out_basic, f.diluted_sh_out as fi_out_dilut
from fin f join dco d on d.name = f.co_name_or_cik
where not regexp_matches(f.co_name_or_cik, '^[0-9]*$')
