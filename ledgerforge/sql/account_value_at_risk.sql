-- Third-largest daily loss of the present holdings over the latest 250 market days.
with holdings as (
  with cmpt as (select th_t_id as t_id, min(th_dts) as cmpt_ts from trade_history where th_st_id = 'CMPT' group by 1),
  h as (
    select t.t_ca_id as accountid, rtrim(t.t_s_symb) as symbol, c.cmpt_ts, h.hh_t_id, h.hh_after_qty
    from holding_history h join trades t on t.t_id = h.hh_t_id left join cmpt c on c.t_id = t.t_id
  ),
  pos as (
    select accountid, symbol, cast(arg_max(hh_after_qty, (cmpt_ts, hh_t_id)) as bigint) as position
    from h group by 1, 2
  ),
  px as (
    select symbol, max(dm_date) as price_date, arg_max(dm_close, dm_date) as last_close
    from (select distinct rtrim(dm_s_symb) as symbol, dm_date, dm_close from daily_market) group by 1
  )
  select pos.accountid, pos.symbol, pos.position, px.last_close, px.price_date,
    cast(pos.position * px.last_close as decimal(20,2)) as value
  from pos left join px using (symbol)
),
days as (select distinct dm_date from daily_market order by 1 desc limit 250),
prices as (select distinct trim(dm_s_symb) as symbol, dm_date, cast(dm_close as double) as price from daily_market),
changes as (select *, lag(price) over (partition by symbol order by dm_date) as before from prices),
losses as (
  select h.accountid, d.dm_date,
    -sum(cast(h.value as double) * case when c.price <> 0 and c.before <> 0 then c.price / c.before - 1 else 0 end) as loss
  from holdings h cross join days d left join changes c on c.symbol = h.symbol and c.dm_date = d.dm_date
  where h.value is not null group by 1, 2
),
ranked as (select *, row_number() over (partition by accountid order by loss desc) as k from losses),
total as (select accountid, cast(sum(value) as decimal(22,2)) as holdings_value from holdings where value is not null group by 1)
select accountid, holdings_value, greatest(coalesce(loss, 0), 0) as value_at_risk
from total left join (select * from ranked where k = 3) using (accountid)
