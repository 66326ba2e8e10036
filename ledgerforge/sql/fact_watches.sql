-- Watch placements of known customers on securities named in SEC records.
with sec as (
  select distinct trim(rtrim(substring(rpad(line, 220, ' '), 19, 15))) as symbol
  from finwire_records where substring(line, 16, 3) = 'SEC'
)
select w.w_c_id as customerid, w.w_s_symb as symbol,
  cast(strftime(w.w_dts, '%Y%m%d') as int) as sk_dateid_dateplaced,
  null::int as sk_dateid_dateremoved, 1 as batchid
from watch_history w
where w.w_action = 'ACTV'
  and w.w_c_id in (select c_id from customer_actions where action_type = 'NEW')
  and w.w_s_symb in (select symbol from sec)
