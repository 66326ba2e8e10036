-- History rows at each trade's latest instant, ties kept, repeats once.
select distinct th_t_id, th_dts, th_st_id from trade_history h
where th_dts = (select max(th_dts) from trade_history x where x.th_t_id = h.th_t_id)
