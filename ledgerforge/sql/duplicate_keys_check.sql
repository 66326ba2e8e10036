-- Natural keys occurring in more than one row of their feed.
with k as (
  select 'hr_employees' as table_name, cast(employeeid as varchar) as key_value, hash(h) as r from hr_employees h
  union all select 'prospects', agencyid, hash(p) from prospects p
  union all select 'trades', cast(t_id as varchar), hash(t) from trades t
  union all select 'tax_rates', tx_id, hash(x) from tax_rates x
  union all select 'industries', in_id, hash(i) from industries i
  union all select 'daily_market', rtrim(dm_s_symb) || '|' || strftime(dm_date, '%Y-%m-%d'), hash(d) from daily_market d
  union all select 'trade_history', cast(th_t_id as varchar) || '|' || th_st_id, hash(h) from trade_history h
)
select table_name, key_value, count(*) as occurrences, count(distinct r) as distinct_rows
from k group by 1, 2 having count(*) > 1
