-- One trade row per status-history row, as first loaded.
with secsym as (
  select distinct nullif(rtrim(substring(rpad(line, 220, ' '), 19, 15)), '') as symbol
  from finwire_records where substring(line, 16, 3) = 'SEC'
),
opens as (
  select ca_id, arg_min(c_id, (action_ts, c_id, ca_b_id is null, ca_b_id)) as c_id,
    arg_min(ca_b_id, (action_ts, c_id, ca_b_id is null, ca_b_id)) as ca_b_id
  from customer_actions where action_type in ('NEW', 'ADDACCT') and ca_id is not null group by ca_id
),
st(code, sname) as (values ('ACTV', 'Active'), ('CMPT', 'Completed'), ('CNCL', 'Canceled'),
  ('PNDG', 'Pending'), ('SBMT', 'Submitted'), ('INAC', 'Inactive')),
tt(code, tname) as (values ('TMB', 'Market Buy'), ('TMS', 'Market Sell'), ('TLB', 'Limit Buy'),
  ('TLS', 'Limit Sell')),
j as (
  select h.th_t_id, h.th_dts, h.th_st_id, st.sname, tt.tname, t.*, o.c_id, o.ca_b_id,
    case when h.th_st_id = 'PNDG' or (h.th_st_id = 'SBMT' and t.t_tt_id in ('TMB', 'TMS')) then h.th_dts end as e,
    case when h.th_st_id in ('CMPT', 'CNCL') then h.th_dts end as c
  from trade_history h
  join st on st.code = h.th_st_id
  join trades t on t.t_id = h.th_t_id
  join tt on tt.code = t.t_tt_id
  join opens o on o.ca_id = t.t_ca_id
  where trim(t.t_s_symb) in (select symbol from secsym)
),
dt as (
  select t_id as tradeid, sname as status, tname as dt_type, t_is_cash as cashflag,
    trim(t_s_symb) as symbol, t_ca_id as accountid, c_id as customerid, ca_b_id as brokerid,
    case when e = cast(cast(e as date) as timestamp) then cast(strftime(e, '%Y%m%d') as int) end as sk_createdateid,
    cast(strftime(c, '%H%M%S') as int) as sk_createtimeid,
    case when e = cast(cast(e as date) as timestamp) then cast(strftime(e, '%Y%m%d') as int) end as sk_closedateid,
    cast(strftime(c, '%H%M%S') as int) as sk_closetimeid,
    t_qty as quantity, t_bid_price as bidprice, t_exec_name as executedby,
    t_trade_price as tradeprice, t_chrg as fee, t_comm as commission, t_tax as tax, 1 as batchid
  from j
)
select * from dt
