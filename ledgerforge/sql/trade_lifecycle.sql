-- One row per trade with its creation and closing instants.
with m as (
  select th_t_id,
    min(case when th_st_id in ('PNDG', 'SBMT') then th_dts end) as create_ts,
    min(case when th_st_id in ('CMPT', 'CNCL') then th_dts end) as close_ts
  from trade_history group by th_t_id
)
select t.t_id as tradeid,
  case t.t_st_id when 'CMPT' then 'Completed' when 'CNCL' then 'Canceled' when 'PNDG' then 'Pending'
    when 'SBMT' then 'Submitted' when 'ACTV' then 'Active' when 'INAC' then 'Inactive' end as status,
  case t.t_tt_id when 'TMB' then 'Market Buy' when 'TMS' then 'Market Sell'
    when 'TLB' then 'Limit Buy' when 'TLS' then 'Limit Sell' end as dt_type,
  t.t_is_cash as cashflag, rtrim(t.t_s_symb) as symbol, t.t_ca_id as accountid,
  m.create_ts, m.close_ts,
  cast(strftime(m.create_ts, '%Y%m%d') as int) as sk_createdateid,
  cast(strftime(m.create_ts, '%H%M%S') as int) as sk_createtimeid,
  cast(strftime(m.close_ts, '%Y%m%d') as int) as sk_closedateid,
  cast(strftime(m.close_ts, '%H%M%S') as int) as sk_closetimeid,
  t.t_qty as quantity, t.t_bid_price as bidprice, t.t_trade_price as tradeprice,
  t.t_chrg as fee, t.t_comm as commission, t.t_tax as tax
from trades t left join m on m.th_t_id = t.t_id
