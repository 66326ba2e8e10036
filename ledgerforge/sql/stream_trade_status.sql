-- Latest status per trade, later stages winning ties.
select th_t_id as tradeid,
  arg_max(th_st_id, (th_dts, case th_st_id when 'PNDG' then 0 when 'SBMT' then 1 when 'CMPT' then 2
                      when 'CNCL' then 3 else -1 end)) as status,
  max(th_dts) as status_ts
from trade_history group by 1
