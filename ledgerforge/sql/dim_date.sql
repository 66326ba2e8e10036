-- Calendar from 2012-01-01 to 2017-12-31, widened to whole years covering every feed date.
with dates as (
  select dm_date as d from daily_market
  union all select cast(th_dts as date) from trade_history
  union all select cast(ct_dts as date) from cash_transactions
  union all select cast(w_dts as date) from watch_history
),
span as (
  select least(date_trunc('year', min(d))::date, date '2012-01-01') as lo,
    greatest(make_date(year(max(d)), 12, 31), date '2017-12-31') as hi from dates
),
c as (select unnest(generate_series(lo, hi, interval 1 day))::date as d from span)
select cast(strftime(d, '%Y%m%d') as int) as sk_dateid, d as datevalue,
  strftime(d, '%B ') || day(d) || strftime(d, ', %Y') as datedesc,
  year(d)::int as calendaryearid, cast(year(d) as varchar) as calendaryeardesc,
  (year(d) * 10 + quarter(d))::int as calendarqtrid, year(d) || ' Q' || quarter(d) as calendarqtrdesc,
  (year(d) * 100 + month(d))::int as calendarmonthid, strftime(d, '%Y %B') as calendarmonthdesc,
  (year(d) * 100 + weekofyear(d))::int as calendarweekid,
  year(d) || '-W' || lpad(cast(weekofyear(d) as varchar), 2, '0') as calendarweekdesc,
  isodow(d)::int as dayofweeknum, strftime(d, '%A') as dayofweekdesc,
  year(d)::int as fiscalyearid, cast(year(d) as varchar) as fiscalyeardesc,
  (year(d) * 10 + quarter(d))::int as fiscalqtrid, year(d) || ' Q' || quarter(d) as fiscalqtrdesc,
  (month(d) = 1 and day(d) = 1) or (month(d) = 12 and day(d) = 25) as holidayflag
from c
