-- Monthly new customers, inactivations and active base at month end.
with j as (
  select c_id, min(action_ts) as joined from customer_actions where action_type = 'NEW' group by c_id
),
l as (
  select i.c_id, min(i.action_ts) as left_ts from customer_actions i join j using (c_id)
  where i.action_type = 'INACT' and i.action_ts >= j.joined group by i.c_id
),
per as (select j.c_id, date_trunc('month', j.joined) as jm, date_trunc('month', l.left_ts) as lm
        from j left join l using (c_id)),
months as (select unnest(generate_series((select min(jm) from per), timestamp '2017-07-01', interval 1 month)) as m),
cnt as (
  select m, (select count(*) from per where jm = m) as n, (select count(*) from per where lm = m) as x
  from months
)
select cast(strftime(m, '%Y%m') as int) as month, n::bigint as new_customers, x::bigint as inactivated,
  (sum(n) over (order by m) - sum(x) over (order by m))::bigint as active_end
from cnt
