-- Tax-rate code table with trailing spaces removed.
select rtrim(tx_id) as tx_id, rtrim(tx_name) as tx_name, tx_rate from tax_rates
