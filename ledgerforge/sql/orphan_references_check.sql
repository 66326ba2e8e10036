-- Id references in the feeds with no parent row.
with accounts as (select ca_id as p from customer_actions where action_type in ('NEW', 'ADDACCT') and ca_id is not null),
customers as (select c_id as p from customer_actions where action_type = 'NEW'),
employees as (select employeeid as p from hr_employees),
tr as (select t_id as p from trades),
c as (
  select 'trade_account' as relation, t_ca_id as v from trades
  union all select 'cash_account', ct_ca_id from cash_transactions
  union all select 'watch_customer', w_c_id from watch_history
  union all select 'account_broker', ca_b_id from customer_actions
  union all select 'employee_manager', managerid from hr_employees
  union all select 'history_trade', th_t_id from trade_history
  union all select 'holding_trade', hh_t_id from holding_history
  union all select 'holding_opener', hh_h_t_id from holding_history
)
select relation, v as child_value, count(*) as child_rows from c
where v is not null and not (
  (relation in ('trade_account', 'cash_account') and v in (select p from accounts))
  or (relation = 'watch_customer' and v in (select p from customers))
  or (relation in ('account_broker', 'employee_manager') and v in (select p from employees))
  or (relation in ('history_trade', 'holding_trade', 'holding_opener') and v in (select p from tr)))
group by 1, 2
