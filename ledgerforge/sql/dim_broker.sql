-- One current row per employee with job code 314; dense keys in column order.
with b as (
  select employeeid as brokerid, managerid, employeefirstname as firstname,
    employeelastname as lastname, employeemi as middleinitial, employeebranch as branch,
    employeeoffice as office, employeephone as phone
  from hr_employees where employeejobcode = 314
)
select row_number() over (order by brokerid nulls first, managerid nulls first, firstname nulls first,
    lastname nulls first, middleinitial nulls first, branch nulls first, office nulls first,
    phone nulls first)::bigint as sk_brokerid, *,
  true as iscurrent, 1 as batchid, date '2012-01-01' as effectivedate, date '9999-12-31' as enddate
from b
