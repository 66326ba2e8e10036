-- Shares sold matched with shares bought, first in first out: overlapping runs of share numbers.
with cmpt as (select th_t_id as t_id, min(th_dts) as ts from trade_history where th_st_id = 'CMPT' group by 1),
runs as (
  select t_id, t_ca_id as accountid, trim(t_s_symb) as symbol, t_tt_id in ('TMS', 'TLS') as sold,
    t_trade_price as price, ts, t_qty,
    sum(t_qty) over (partition by t_ca_id, trim(t_s_symb), t_tt_id in ('TMS', 'TLS') order by ts, t_id
      rows unbounded preceding) as last
  from trades join cmpt using (t_id) where t_st_id = 'CMPT' and t_qty > 0
),
met as (
  select b.t_id as buy_tradeid, s.t_id as sell_tradeid, b.accountid, b.symbol,
    cast(least(b.last, s.last) - greatest(b.last - b.t_qty, s.last - s.t_qty) as bigint) as quantity,
    s.price - b.price as rise, cast(greatest(b.ts, s.ts) as date) as closed_date
  from runs b join runs s on b.accountid = s.accountid and b.symbol = s.symbol and not b.sold and s.sold
)
select buy_tradeid, sell_tradeid, accountid, symbol, quantity, cast(quantity * rise as decimal(20,2)) as gain, closed_date
from met where quantity > 0
