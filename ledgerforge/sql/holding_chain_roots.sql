-- The trade that first opened each holding's position.
with recursive l as (select distinct hh_t_id, hh_h_t_id from holding_history),
walk(start, cur, steps, path) as (
  select hh_t_id, hh_t_id, 0, [hh_t_id] from l
  union all
  select w.start, l.hh_h_t_id, w.steps + 1, list_append(w.path, l.hh_h_t_id)
  from walk w join l on l.hh_t_id = w.cur
  where l.hh_h_t_id <> l.hh_t_id and not list_contains(w.path, l.hh_h_t_id)
),
ends as (select start, arg_max(cur, steps) as last, max(steps) as steps from walk group by start)
select ends.start as tradeid,
  case when l.hh_t_id is null or l.hh_h_t_id = l.hh_t_id then ends.last end as root_trade,
  case when l.hh_t_id is null or l.hh_h_t_id = l.hh_t_id then ends.steps end::int as steps
from ends left join l on l.hh_t_id = ends.last
