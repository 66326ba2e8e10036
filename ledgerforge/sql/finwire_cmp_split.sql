-- Company records sliced from CMP newswire lines.
with l as (
  select file_name, rpad(line, 543, ' ') as s from finwire_records where substring(line, 16, 3) = 'CMP'
)
select file_name,
  try_strptime(substring(s, 1, 15), '%Y%m%d-%H%M%S') as pts,
  nullif(rtrim(substring(s, 19, 60)), '') as company_name,
  try_cast(trim(substring(s, 79, 10)) as bigint) as cik,
  nullif(rtrim(substring(s, 89, 4)), '') as status,
  nullif(rtrim(substring(s, 93, 2)), '') as industry_id,
  nullif(rtrim(substring(s, 95, 4)), '') as sprating,
  case when regexp_matches(trim(substring(s, 99, 8)), '^[0-9]{8}$')
       then try_strptime(trim(substring(s, 99, 8)), '%Y%m%d')::date end as founding_date,
  nullif(rtrim(substring(s, 107, 80)), '') as addr_line1,
  nullif(rtrim(substring(s, 187, 80)), '') as addr_line2,
  nullif(rtrim(substring(s, 267, 12)), '') as postal_code,
  nullif(rtrim(substring(s, 279, 25)), '') as city,
  nullif(rtrim(substring(s, 304, 20)), '') as state_province,
  nullif(rtrim(substring(s, 324, 24)), '') as country,
  nullif(rtrim(substring(s, 348, 46)), '') as ceo_name,
  nullif(rtrim(substring(s, 394, 150)), '') as description
from l
