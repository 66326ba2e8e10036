-- Day-over-day close moves above ten percent.
with p as (select distinct rtrim(dm_s_symb) as symbol, dm_date, dm_close from daily_market),
q as (select *, lag(dm_close) over (partition by symbol order by dm_date) as prev_close from p)
select symbol, dm_date, prev_close, dm_close as close,
  cast(dm_close as double) / cast(prev_close as double) - 1 as move
from q
where prev_close is not null and prev_close <> 0
  and abs(cast(dm_close as double) / cast(prev_close as double) - 1) > 0.10
