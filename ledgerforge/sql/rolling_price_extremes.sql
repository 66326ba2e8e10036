-- The 52-row rolling high and low with price-ordered high and low dates.
with p as (select distinct dm_s_symb as symbol, dm_date, dm_close, dm_high, dm_low, dm_vol from daily_market)
select symbol, dm_date,
  max(dm_high) over (partition by symbol order by dm_date rows between 51 preceding and current row) as rolling_high,
  min(dm_low) over (partition by symbol order by dm_date rows between 51 preceding and current row) as rolling_low,
  first_value(dm_date) over (partition by symbol order by dm_high desc, dm_date rows between 51 preceding and current row) as high_date,
  first_value(dm_date) over (partition by symbol order by dm_low asc, dm_date rows between 51 preceding and current row) as low_date
from p
