-- Quarterly filings sliced from FIN lines whose numbers and dates all parse.
with l as (
  select file_name, rpad(line, 246, ' ') as s from finwire_records where substring(line, 16, 3) = 'FIN'
), p as (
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
  from l
)
select * from p
where pts is not null and year is not null and quarter is not null and qtr_start_date is not null
  and posting_date is not null and revenue is not null and earnings is not null and eps is not null
  and diluted_eps is not null and margin is not null and inventory is not null and assets is not null
  and liabilities is not null and sh_out is not null and diluted_sh_out is not null
