-- Net cash per opened account and day, the account's first opening giving the customer.
with opens as (
  select ca_id, arg_min(c_id, (action_ts, c_id, ca_b_id is null, ca_b_id)) as c_id
  from customer_actions where action_type in ('NEW', 'ADDACCT') and ca_id is not null group by ca_id
)
select o.c_id as customerid, c.ct_ca_id as accountid,
  cast(strftime(cast(c.ct_dts as date), '%Y%m%d') as int) as sk_dateid,
  cast(sum(c.ct_amt) as decimal(15,2)) as cash, null::int as batchid
from cash_transactions c join opens o on o.ca_id = c.ct_ca_id
group by o.c_id, c.ct_ca_id, cast(c.ct_dts as date)
