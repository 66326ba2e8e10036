-- The fixed status-type and trade-type code lists.
select * from (values
  ('status_type', 'ACTV', 'Active', null::int, null::int),
  ('status_type', 'CMPT', 'Completed', null, null),
  ('status_type', 'CNCL', 'Canceled', null, null),
  ('status_type', 'PNDG', 'Pending', null, null),
  ('status_type', 'SBMT', 'Submitted', null, null),
  ('status_type', 'INAC', 'Inactive', null, null),
  ('trade_type', 'TMB', 'Market Buy', 0, 1),
  ('trade_type', 'TMS', 'Market Sell', 1, 1),
  ('trade_type', 'TLB', 'Limit Buy', 0, 0),
  ('trade_type', 'TLS', 'Limit Sell', 1, 0)
) t(list, code, name, is_sell, is_mrkt)
