-- Completed cash trades per account and moment, and what was posted then.
with done as (select th_t_id as t_id, min(th_dts) as ts from trade_history where th_st_id = 'CMPT' group by 1),
owed as (
  select t_ca_id as accountid, ts as trade_ts, 0.005 * sum(t_qty) + 0.01 as slack,
    case when bool_and(t_trade_price is not null and t_qty is not null and t_chrg is not null and t_comm is not null)
      then sum(t_trade_price * t_qty * case when t_tt_id in ('TMB', 'TLB') then -1 else 1 end - t_chrg - t_comm)
      end as expected
  from trades join done using (t_id) where t_is_cash and t_st_id = 'CMPT' group by 1, 2
),
posted as (select ct_ca_id as accountid, ct_dts as trade_ts, sum(ct_amt) as posted, count(*) as postings
  from cash_transactions group by 1, 2)
select o.accountid, o.trade_ts, cast(expected as decimal(22,2)) as expected, cast(posted as decimal(22,2)) as posted,
  coalesce(postings, 0) as postings,
  case when expected is null then 'incomplete' when abs(posted - expected) <= slack then 'settled'
    when postings > 0 then 'different amount'
    when exists (select 1 from cash_transactions c where c.ct_dts = o.trade_ts and c.ct_ca_id <> o.accountid
      and abs(c.ct_amt - o.expected) <= o.slack) then 'other account'
    else 'missing' end as outcome
from owed o left join posted p on o.accountid = p.accountid and o.trade_ts = p.trade_ts
