-- Open watchers, periods and watchers ever per security.
with ev as (
  select distinct w_c_id as customerid, upper(trim(w_s_symb)) as symbol, w_dts, w_action
  from watch_history
),
m as (
  select *,
    lag(w_action) over w as prev,
    min(case when w_action = 'CNCL' then w_dts end) over (w rows between 1 following and unbounded following) as endts
  from ev
  window w as (partition by customerid, symbol order by w_dts, case when w_action = 'ACTV' then 0 else 1 end)
),
wp as (
  select customerid, symbol, w_dts as placed_ts, endts as removed_ts,
    cast(strftime(w_dts, '%Y%m%d') as int) as sk_dateid_dateplaced,
    cast(strftime(endts, '%Y%m%d') as int) as sk_dateid_dateremoved
  from m where w_action = 'ACTV' and (prev is null or prev <> 'ACTV')
)
select symbol, count(distinct customerid) filter (where removed_ts is null) as open_watchers,
  count(*) as periods, count(distinct customerid) as watchers_ever
from wp group by symbol
