-- Dividend in force divided by the day's close, in percent.
with sec as (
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
prices as (
  select distinct rtrim(dm_s_symb) as symbol, dm_date, dm_close, dm_high, dm_low, dm_vol from daily_market
),
d as (select trim(symbol) as symbol, pts, max(dividend) as dividend from sec
      where symbol is not null and pts is not null group by 1, 2),
pr as (select trim(symbol) as symbol, dm_date, dm_close from prices),
m as (
  select pr.symbol, pr.dm_date, pr.dm_close, arg_max(d.dividend, d.pts) as dividend
  from pr join d on d.symbol = pr.symbol and cast(d.pts as date) <= pr.dm_date
  group by pr.symbol, pr.dm_date, pr.dm_close
)
select symbol, dm_date, dividend, dm_close as closeprice,
  cast(case when cast(dm_close * 100 as hugeint) = 0 then null else cast(sign((cast(dividend * 100 as hugeint) * 10000)) * sign(cast(dm_close * 100 as hugeint)) * ((abs((cast(dividend * 100 as hugeint) * 10000)) * 2 + abs(cast(dm_close * 100 as hugeint))) // (2 * abs(cast(dm_close * 100 as hugeint)))) as decimal(38,0)) / 100 end as decimal(12,2)) as yield
from m
