-- Purchases and sales of equal size in one security by different accounts within an hour.
with done as (select th_t_id as t_id, min(th_dts) as ts from trade_history where th_st_id = 'CMPT' group by 1),
owners as (select ca_id, arg_min(c_id, {'a': action_ts, 'c': c_id}) as owner from customer_actions
  where action_type in ('NEW', 'ADDACCT') and ca_id is not null group by 1),
t as (select t_id, trim(t_s_symb) as symbol, t_qty, t_ca_id, ts, t_tt_id in ('TMB', 'TLB') as bought, owner
  from trades join done using (t_id) left join owners on ca_id = t_ca_id
  where t_st_id = 'CMPT' and t_tt_id in ('TMB', 'TLB', 'TMS', 'TLS') and t_qty > 0)
select b.t_id as buy_tradeid, s.t_id as sell_tradeid, b.symbol, b.t_qty as quantity, b.t_ca_id as buy_accountid,
  s.t_ca_id as sell_accountid, b.ts as buy_ts, s.ts as sell_ts, coalesce(b.owner = s.owner, false) as same_customer
from t b join t s on b.bought and not s.bought and b.symbol = s.symbol and b.t_qty = s.t_qty and b.t_ca_id <> s.t_ca_id
  and s.ts between b.ts - interval 1 hour and b.ts + interval 1 hour
