-- Depth, root and broken flag of each employee's management chain.
with recursive e as (select distinct employeeid, managerid from hr_employees),
walk(start, cur, depth, path) as (
  select employeeid, employeeid, 0, [employeeid] from e
  union all
  select w.start, e.managerid, w.depth + 1, list_append(w.path, e.managerid)
  from walk w join e on e.employeeid = w.cur
  where e.managerid <> e.employeeid and not list_contains(w.path, e.managerid)
),
ends as (
  select start, arg_max(cur, depth) as last, max(depth) as depth from walk group by start
),
res as (
  select ends.start, ends.last, ends.depth, e.managerid as last_mgr from ends left join e on e.employeeid = ends.last
),
rep as (select managerid, count(*) as n from e where managerid <> employeeid group by 1)
select r.start as employeeid,
  case when r.last_mgr = r.last then r.last end as root_id,
  case when r.last_mgr = r.last then r.depth end::int as depth,
  not coalesce(r.last_mgr = r.last, false) as broken,
  coalesce(rep.n, 0)::bigint as reports
from res r left join rep on rep.managerid = r.start
