-- Trailing-twelve-month revenue, earnings and EPS per company quarter.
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
  and liabilities is not null and sh_out is not null and diluted_sh_out is not null),
fres as (
  select f.*, (
    select min(c) from (
      select n.cik as c from names n where regexp_matches(f.co_name_or_cik, '^[0-9]+$')
        and n.cik = try_cast(f.co_name_or_cik as bigint)
      union all
      select n.cik from names n where not regexp_matches(f.co_name_or_cik, '^[0-9]+$')
        and n.ref_name = f.co_name_or_cik and n.from_ts <= f.pts and (n.to_ts is null or f.pts < n.to_ts)
    )) as companyid
  from (select *, row_number() over () as _fid from fin) f
),
q as (
  select companyid, year, quarter, max({'pts': pts, 'eps': eps, 'revenue': revenue, 'earnings': earnings}) as r
  from fres where companyid is not null group by 1, 2, 3
),
qq as (select companyid, year, quarter, r.pts as pts, r.eps as eps, r.revenue as revenue,
          r.earnings as earnings, year * 4 + quarter - 1 as qi from q)
select a.companyid, a.year, a.quarter, a.revenue, a.earnings, a.eps,
  case when count(*) = 4 then cast(sum(b.revenue) as decimal(17,2)) end as ttm_revenue,
  case when count(*) = 4 then cast(sum(b.earnings) as decimal(17,2)) end as ttm_earnings,
  case when count(*) = 4 then cast(sum(b.eps) as decimal(12,2)) end as ttm_eps
from qq a join qq b on b.companyid = a.companyid and b.qi between a.qi - 3 and a.qi
group by a.companyid, a.year, a.quarter, a.revenue, a.earnings, a.eps
