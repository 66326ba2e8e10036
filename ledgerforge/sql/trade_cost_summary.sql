-- Monthly cost profile of completed trades by trade type.
select t_tt_id as trade_type, cast(strftime(t_dts, '%Y%m') as int) as month,
  count(*) as trades, sum(t_qty)::bigint as shares,
  cast(sum(t_trade_price * t_qty) as decimal(22,2)) as traded_value,
  cast(sum(t_chrg) as decimal(20,2)) as fees, cast(sum(t_comm) as decimal(20,2)) as commissions,
  cast(sum(t_tax) as decimal(20,2)) as taxes,
  cast(sum(t_comm) as double) / cast(sum(t_trade_price * t_qty) as double) as commission_rate,
  count(*) filter (where t_comm > t_trade_price * t_qty or t_chrg > t_trade_price * t_qty) as over_value
from trades where t_st_id = 'CMPT' group by 1, 2
