-- Company history: one version per CIK and timestamp with closed validity ranges.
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
st(code, sname) as (values ('ACTV', 'Active'), ('CMPT', 'Completed'), ('CNCL', 'Canceled'),
  ('PNDG', 'Pending'), ('SBMT', 'Submitted'), ('INAC', 'Inactive')),
one as (
  select cik, pts, max({'company_name': company_name, 'status': status, 'industry_id': industry_id,
      'sprating': sprating, 'founding_date': founding_date, 'city': city, 'country': country,
      'ceo_name': ceo_name}) as r
  from (select distinct * exclude (file_name) from cmp)
  where cik is not null and pts is not null group by cik, pts
),
v as (
  select o.cik as companyid, o.pts, nullif(trim(o.r.company_name), '') as name, st.sname as status,
    rtrim(i.in_name) as industry, nullif(trim(o.r.sprating), '') as sprating,
    not coalesce(starts_with(nullif(trim(o.r.sprating), ''), 'A') or starts_with(nullif(trim(o.r.sprating), ''), 'BBB'), false) as islowgrade,
    nullif(trim(o.r.ceo_name), '') as ceo, nullif(trim(o.r.city), '') as city, nullif(trim(o.r.country), '') as country,
    o.r.founding_date as foundingdate,
    lead(cast(o.pts as date)) over (partition by o.cik order by o.pts) as nxt
  from one o left join st on st.code = o.r.status
  left join industries i on rtrim(i.in_id) = o.r.industry_id
)
select companyid, pts, name, status, industry, sprating, islowgrade, ceo, city, country, foundingdate,
  cast(pts as date) as effectivedate, coalesce(nxt, date '9999-12-31') as enddate, nxt is null as iscurrent
from v
