-- NULLs in the company dimension's required columns, per column.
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
r as (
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
n as (
  select 'companyid' as column_name, companyid from r where companyid is null
  union all select 'status' as column_name, companyid from r where status is null
  union all select 'name' as column_name, companyid from r where name is null
  union all select 'industry' as column_name, companyid from r where industry is null
  union all select 'ceo' as column_name, companyid from r where ceo is null
  union all select 'postalcode' as column_name, companyid from r where postalcode is null
  union all select 'city' as column_name, companyid from r where city is null
  union all select 'stateprov' as column_name, companyid from r where stateprov is null
  union all select 'description' as column_name, companyid from r where description is null
  union all select 'iscurrent' as column_name, companyid from r where iscurrent is null
  union all select 'batchid' as column_name, companyid from r where batchid is null
  union all select 'effectivedate' as column_name, companyid from r where effectivedate is null
  union all select 'enddate' as column_name, companyid from r where enddate is null
)
select 'dimcompany' as table_name, column_name, count(*) as null_rows, min(companyid) as example_companyid
from n group by column_name
