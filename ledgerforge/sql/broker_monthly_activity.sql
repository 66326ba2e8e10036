-- Trades placed, completed and commission earned per broker and month.
with opens as (
  select ca_id, arg_min(ca_b_id, (action_ts, c_id, ca_b_id is null, ca_b_id)) as brokerid
  from customer_actions where action_type in ('NEW', 'ADDACCT') and ca_id is not null group by ca_id
)
select o.brokerid, cast(strftime(t.t_dts, '%Y%m') as int) as month, count(*) as trades,
  count(*) filter (where t.t_st_id = 'CMPT') as completed,
  cast(coalesce(sum(t.t_comm) filter (where t.t_st_id = 'CMPT'), 0) as decimal(20,2)) as commission,
  coalesce(sum(t.t_qty) filter (where t.t_st_id = 'CMPT'), 0)::bigint as shares
from trades t join opens o on o.ca_id = t.t_ca_id
where o.brokerid is not null
group by 1, 2
