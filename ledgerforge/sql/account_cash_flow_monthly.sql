-- Monthly inflows, outflows and net cash per account.
select ct_ca_id as accountid, cast(strftime(ct_dts, '%Y%m') as int) as month,
  cast(coalesce(sum(ct_amt) filter (where ct_amt > 0), 0) as decimal(20,2)) as inflow,
  cast(coalesce(sum(ct_amt) filter (where ct_amt < 0), 0) as decimal(20,2)) as outflow,
  cast(sum(ct_amt) as decimal(20,2)) as net, count(*) as postings
from cash_transactions group by 1, 2
