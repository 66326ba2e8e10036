-- Final balances equal the batch aggregate over all postings.
select ct_ca_id as accountid, cast(sum(ct_amt) as decimal(22,2)) as balance, count(*) as postings,
  max(ct_dts) as last_posting_ts
from cash_transactions group by 1
