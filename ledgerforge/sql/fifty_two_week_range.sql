-- Highest high and lowest low of the past calendar year per security and day.
with prices as (
  select distinct rtrim(dm_s_symb) as symbol, dm_date, dm_close, dm_high, dm_low, dm_vol from daily_market
)
select p.symbol, p.dm_date, p.dm_close as closeprice, p.dm_high as dayhigh, p.dm_low as daylow,
  p.dm_vol as volume,
  (select max(q.dm_high) from prices q where q.symbol = p.symbol and q.dm_date > p.dm_date - interval 1 year and q.dm_date <= p.dm_date) as fiftytwoweekhigh,
  (select min(q.dm_date) from prices q where q.symbol = p.symbol and q.dm_date > p.dm_date - interval 1 year and q.dm_date <= p.dm_date
     and q.dm_high = (select max(r.dm_high) from prices r where r.symbol = p.symbol and r.dm_date > p.dm_date - interval 1 year and r.dm_date <= p.dm_date)) as fiftytwoweekhighdate,
  (select min(q.dm_low) from prices q where q.symbol = p.symbol and q.dm_date > p.dm_date - interval 1 year and q.dm_date <= p.dm_date) as fiftytwoweeklow,
  (select min(q.dm_date) from prices q where q.symbol = p.symbol and q.dm_date > p.dm_date - interval 1 year and q.dm_date <= p.dm_date
     and q.dm_low = (select min(r.dm_low) from prices r where r.symbol = p.symbol and r.dm_date > p.dm_date - interval 1 year and r.dm_date <= p.dm_date)) as fiftytwoweeklowdate
from prices p
