-- Every account's cash and holdings at each month's last day, looked up as of that day.
with cmpt as (select th_t_id as t_id, min(th_dts) as ts from trade_history where th_st_id = 'CMPT' group by 1),
changes as (
  select t_ca_id as accountid, trim(t_s_symb) as symbol, ts, hh_t_id, hh_after_qty
  from holding_history join trades on t_id = hh_t_id join cmpt using (t_id)
),
firsts as (
  select accountid, min(m) as lo from (
    select ct_ca_id as accountid, date_trunc('month', ct_dts) as m from cash_transactions
    union all select accountid, date_trunc('month', ts) from changes) group by 1
),
months as (
  select accountid, cast(unnest(generate_series(lo, timestamp '2017-07-01', interval 1 month)) as date) as m from firsts
),
cash as (
  select accountid, m, coalesce(sum(ct_amt) filter (ct_dts < m), 0) as opening, coalesce(sum(ct_amt), 0) as closing
  from months left join cash_transactions on ct_ca_id = accountid and ct_dts < m + interval 1 month group by 1, 2
),
held as (
  select accountid, m, symbol, arg_max(hh_after_qty, (ts, hh_t_id)) as position
  from months join changes using (accountid) where ts < m + interval 1 month group by 1, 2, 3
),
priced as (
  select m, trim(dm_s_symb) as symbol, arg_max(dm_close, dm_date) as price
  from (select distinct m from months) join daily_market on dm_date < m + interval 1 month group by 1, 2
),
worth as (
  select accountid, m, coalesce(sum(position * price), 0) as v, count(*) filter (position <> 0 and price is null) as unpriced
  from held left join priced using (m, symbol) group by 1, 2
)
select accountid, cast(strftime(m, '%Y%m') as int) as month, cast(opening as decimal(22,2)) as opening_cash,
  cast(closing as decimal(22,2)) as closing_cash, cast(coalesce(v, 0) as decimal(22,2)) as holdings_value,
  coalesce(unpriced, 0) as unpriced
from cash left join worth using (accountid, m)
