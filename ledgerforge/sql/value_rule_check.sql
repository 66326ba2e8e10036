-- Values breaking the account tax-status and holding-price rules.
select distinct 'taxstatus' as rule, ca_id as id, trim(ca_tax_st) as value from customer_actions
where action_type in ('NEW', 'ADDACCT', 'UPDACCT') and trim(ca_tax_st) not in ('0', '1', '2')
union
select distinct 'currentprice', t_id, cast(t_bid_price as varchar) from trades
where t_id in (select hh_t_id from holding_history) and not (t_bid_price > 0)
