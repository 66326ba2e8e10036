-- One row per second of the day.
with s as (select range::int as s from range(86400)),
p as (select s // 3600 as h, (s % 3600) // 60 as m, s % 60 as x from s)
select (h * 10000 + m * 100 + x)::int as sk_timeid, printf('%02d:%02d:%02d', h, m, x) as timevalue,
  h::int as hourid, printf('%02d', h) as hourdesc, m::int as minuteid, printf('%02d:%02d', h, m) as minutedesc,
  x::int as secondid, printf('%02d:%02d:%02d', h, m, x) as seconddesc,
  h >= 9 and h < 16 as markethoursflag, h >= 8 and h < 17 as officehoursflag
from p
