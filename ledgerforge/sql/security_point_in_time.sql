-- Security history tied to the company each record names at its time.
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
names as (
  select cik, company_name as ref_name, pts as from_ts,
    lead(pts) over (partition by cik order by pts) as to_ts
  from (select cik, pts, max(company_name) as company_name from cmp
        where cik is not null and pts is not null group by cik, pts)
),
srec as (select distinct * exclude (file_name) from sec where symbol is not null and pts is not null),
res as (
  select s.*, (
    select min(c) from (
      select n.cik as c from names n where regexp_matches(s.co_name_or_cik, '^[0-9]+$')
        and n.cik = try_cast(s.co_name_or_cik as bigint)
      union all
      select n.cik from names n where not regexp_matches(s.co_name_or_cik, '^[0-9]+$')
        and n.ref_name = s.co_name_or_cik and n.from_ts <= s.pts and (n.to_ts is null or s.pts < n.to_ts)
    )) as companyid
  from srec s
),
st(code, sname) as (values ('ACTV', 'Active'), ('CMPT', 'Completed'), ('CNCL', 'Canceled'),
  ('PNDG', 'Pending'), ('SBMT', 'Submitted'), ('INAC', 'Inactive')),
one as (
  select symbol, pts, max({'companyid': companyid, 'status': status, 'issue_type': issue_type,
      'name': name, 'ex_id': ex_id, 'sh_out': sh_out, 'dividend': dividend,
      'first_trade_date': first_trade_date}) as r
  from res where companyid is not null group by symbol, pts
),
v as (
  select o.symbol, o.pts, o.r.companyid as companyid, st.sname as status, o.r.issue_type as issue,
    o.r.name as name, o.r.ex_id as exchangeid, o.r.sh_out as sharesoutstanding,
    o.r.dividend as dividend, o.r.first_trade_date as firsttrade,
    lead(cast(o.pts as date)) over (partition by o.symbol order by o.pts) as nxt
  from one o left join st on st.code = o.r.status
)
select symbol, pts, companyid, status, issue, name, exchangeid, sharesoutstanding, dividend, firsttrade,
  cast(pts as date) as effectivedate, coalesce(nxt, date '9999-12-31') as enddate, nxt is null as iscurrent
from v
