-- Security records sliced from SEC newswire lines.
with l as (
  select file_name, rpad(line, 220, ' ') as s from finwire_records where substring(line, 16, 3) = 'SEC'
)
select file_name,
  try_strptime(substring(s, 1, 15), '%Y%m%d-%H%M%S') as pts,
  nullif(rtrim(substring(s, 19, 15)), '') as symbol,
  nullif(rtrim(substring(s, 34, 6)), '') as issue_type,
  nullif(rtrim(substring(s, 40, 4)), '') as status,
  nullif(rtrim(substring(s, 44, 70)), '') as name,
  nullif(rtrim(substring(s, 114, 6)), '') as ex_id,
  try_cast(trim(substring(s, 120, 13)) as bigint) as sh_out,
  case when regexp_matches(trim(substring(s, 133, 8)), '^[0-9]{8}$')
       then try_strptime(trim(substring(s, 133, 8)), '%Y%m%d')::date end as first_trade_date,
  case when regexp_matches(trim(substring(s, 141, 8)), '^[0-9]{8}$')
       then try_strptime(trim(substring(s, 141, 8)), '%Y%m%d')::date end as first_trade_exchg,
  try_cast(trim(substring(s, 149, 12)) as decimal(10,2)) as dividend,
  nullif(rtrim(substring(s, 161, 60)), '') as co_name_or_cik
from l
