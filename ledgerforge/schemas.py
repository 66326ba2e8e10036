"""Fixed values of the brokerage warehouse: code lists and record layouts."""

from __future__ import annotations

# Status codes and their names (warehouse StatusType).
STATUS_TYPES = [
    ("ACTV", "Active"),
    ("CMPT", "Completed"),
    ("CNCL", "Canceled"),
    ("PNDG", "Pending"),
    ("SBMT", "Submitted"),
    ("INAC", "Inactive"),
]

# Trade type codes: name, is-sell flag, is-market flag (warehouse TradeType).
TRADE_TYPES = [
    ("TMB", "Market Buy", 0, 1),
    ("TMS", "Market Sell", 1, 1),
    ("TLB", "Limit Buy", 0, 0),
    ("TLS", "Limit Sell", 1, 0),
]

# Accepted S&P ratings; any other non-blank rating raises an alert.
VALID_SP_RATINGS = [
    "AAA", "AA+", "AA-", "A+", "A-", "BBB+", "BBB-", "BB+", "BB-",
    "B+", "B-", "CCC+", "CCC-", "CC", "C", "D",
]

# Job code of brokers in the HR feed.
BROKER_JOB_CODE = 314

# Open-ended validity.
END_OF_TIME = "9999-12-31"

# Default run date of the historical load.
DEFAULT_AS_OF = "2017-07-07"

# Newswire fixed-width layouts: (field, width) in line order. Every record
# starts with the posting timestamp (15) and the record type (3).
CMP_LAYOUT = [
    ("pts", 15), ("rec_type", 3), ("company_name", 60), ("cik", 10),
    ("status", 4), ("industry_id", 2), ("sprating", 4), ("founding_date", 8),
    ("addr_line1", 80), ("addr_line2", 80), ("postal_code", 12), ("city", 25),
    ("state_province", 20), ("country", 24), ("ceo_name", 46),
    ("description", 150),
]
SEC_LAYOUT = [
    ("pts", 15), ("rec_type", 3), ("symbol", 15), ("issue_type", 6),
    ("status", 4), ("name", 70), ("ex_id", 6), ("sh_out", 13),
    ("first_trade_date", 8), ("first_trade_exchg", 8), ("dividend", 12),
    ("co_name_or_cik", 60),
]
FIN_LAYOUT = [
    ("pts", 15), ("rec_type", 3), ("year", 4), ("quarter", 1),
    ("qtr_start_date", 8), ("posting_date", 8), ("revenue", 17),
    ("earnings", 17), ("eps", 12), ("diluted_eps", 12), ("margin", 12),
    ("inventory", 17), ("assets", 17), ("liabilities", 17), ("sh_out", 13),
    ("diluted_sh_out", 13), ("co_name_or_cik", 60),
]

# Raw feeds of one load.
FEEDS = [
    "customer_actions", "hr_employees", "prospects", "finwire_records",
    "daily_market", "trades", "trade_history", "holding_history",
    "cash_transactions", "watch_history", "tax_rates", "industries",
]

# Warehouse text widths (CHAR/VARCHAR n) of columns fed from the feeds.
# table -> column -> width.
WAREHOUSE_TEXT_WIDTHS = {
    "dimbroker": {"firstname": 50, "lastname": 50, "middleinitial": 1,
                  "branch": 50, "office": 50, "phone": 14},
    "dimcompany": {"status": 10, "name": 60, "industry": 50, "sprating": 4,
                   "ceo": 100, "addressline1": 80, "addressline2": 80,
                   "postalcode": 12, "city": 25, "stateprov": 20,
                   "country": 24, "description": 150},
    "dimcustomer": {"taxid": 20, "status": 10, "lastname": 30,
                    "firstname": 30, "middleinitial": 1, "gender": 1,
                    "addressline1": 80, "addressline2": 80, "postalcode": 12,
                    "city": 25, "stateprov": 20, "country": 24,
                    "phone1": 30, "phone2": 30, "phone3": 30, "email1": 50,
                    "email2": 50, "agencyid": 30},
    "dimaccount": {"status": 10, "accountdesc": 50},
    "dimsecurity": {"symbol": 15, "issue": 6, "status": 10, "name": 70,
                    "exchangeid": 6},
    "dimtrade": {"status": 10, "dt_type": 12, "executedby": 64},
    "prospect": {"agencyid": 30, "lastname": 30, "firstname": 30,
                 "middleinitial": 1, "gender": 1, "addressline1": 80,
                 "addressline2": 80, "postalcode": 12, "city": 25,
                 "state": 20, "country": 24, "phone": 30,
                 "maritalstatus": 1, "ownorrentflag": 1, "employer": 30},
    "taxrate": {"tx_id": 4, "tx_name": 50},
    "industry": {"in_id": 2, "in_name": 50, "in_sc_id": 4},
}

# Warehouse numeric precisions (NUMERIC(p[,s]) and INTEGER) of fed columns.
# table -> column -> (precision, scale); INTEGER is (10, 0) within 32 bits.
WAREHOUSE_NUMERIC_PRECISION = {
    "dimsecurity": {"sharesoutstanding": (10, 0), "dividend": (10, 2)},
    "dimtrade": {"quantity": (6, 0), "bidprice": (8, 2), "tradeprice": (8, 2),
                 "fee": (10, 2), "commission": (10, 2), "tax": (10, 2)},
    "financial": {"fi_revenue": (15, 2), "fi_net_earn": (15, 2),
                  "fi_basic_eps": (10, 2), "fi_dilut_eps": (10, 2),
                  "fi_margin": (10, 2), "fi_inventory": (15, 2),
                  "fi_assets": (15, 2), "fi_liability": (15, 2),
                  "fi_out_basic": (12, 0), "fi_out_dilut": (12, 0)},
    "prospect": {"income": (9, 0), "numbercars": (2, 0),
                 "numberchildren": (2, 0), "age": (3, 0),
                 "creditrating": (4, 0), "numbercreditcards": (2, 0),
                 "networth": (12, 0)},
    "factholdings": {"currentholding": (6, 0), "currentprice": (8, 2)},
    "factmarkethistory": {"volume": (12, 0), "closeprice": (8, 2)},
    "factcashbalances": {"cash": (15, 2)},
}

# Staging tables that delimited feed files fill.
# table -> columns and types, in file order.
DELIMITED_STAGING = {
    "customer": "actiontype string, actionts timestamp_ntz, c_id bigint, c_tax_id string, c_gndr string, "
                "c_tier string, c_dob date, c_l_name string, c_f_name string, c_m_name string, "
                "c_adline1 string, c_adline2 string, c_zipcode string, c_city string, c_state_prov string, "
                "c_ctry string, c_prim_email string, c_alt_email string, "
                "c_phone_1_ctry_code string, c_phone_1_area_code string, c_phone_1_local string, "
                "c_phone_1_ext string, c_phone_2_ctry_code string, c_phone_2_area_code string, "
                "c_phone_2_local string, c_phone_2_ext string, c_phone_3_ctry_code string, "
                "c_phone_3_area_code string, c_phone_3_local string, c_phone_3_ext string, "
                "c_lcl_tx_id string, c_nat_tx_id string, ca_id bigint, ca_tax_st string, ca_b_id bigint, "
                "ca_name string",
    "hr": "employeeid bigint, managerid bigint, employeefirstname string, employeelastname string, "
          "employeemi string, employeejobcode bigint, employeebranch string, employeeoffice string, "
          "employeephone string",
    "prospect": "agencyid string, lastname string, firstname string, middleinitial string, gender string, "
                "addressline1 string, addressline2 string, postalcode string, city string, state string, "
                "country string, phone string, income bigint, numbercars bigint, numberchildren bigint, "
                "maritalstatus string, age bigint, creditrating bigint, ownorrentflag string, "
                "employer string, numbercreditcards bigint, networth bigint",
    "daily_market": "dm_date date, dm_s_symb string, dm_close decimal(8,2), dm_high decimal(8,2), "
                    "dm_low decimal(8,2), dm_vol decimal(12,0)",
    "trade": "t_id bigint, t_dts timestamp_ntz, t_st_id string, t_tt_id string, t_is_cash boolean, "
             "t_s_symb string, t_qty int, t_bid_price decimal(8,2), t_ca_id bigint, t_exec_name string, "
             "t_trade_price decimal(8,2), t_chrg decimal(10,2), t_comm decimal(10,2), t_tax decimal(10,2)",
    "trade_history": "th_t_id bigint, th_dts timestamp_ntz, th_st_id string",
    "holding_history": "hh_h_t_id bigint, hh_t_id bigint, hh_before_qty int, hh_after_qty int",
    "cash_transaction": "ct_ca_id bigint, ct_dts timestamp_ntz, ct_amt decimal(10,2), ct_name string",
    "watch_history": "w_c_id bigint, w_s_symb string, w_dts timestamp_ntz, w_action string",
    "tax_rate": "tx_id string, tx_name string, tx_rate decimal(6,5)",
    "industry": "in_id string, in_name string, in_sc_id string",
}

# Staging tables that no feed fills; they are created empty.
EMPTY_STAGING = {
    "account": "cdc_flag string, cdc_dsn bigint, ca_id bigint, ca_b_id bigint, ca_c_id bigint, "
               "ca_name string, ca_tax_st bigint, ca_st_id string",
    "date": "sk_dateid bigint, datevalue string, datedesc string, calendaryearid int, "
            "calendaryeardesc string, calendarqtrid int, calendarqtrdesc string, calendarmonthid int, "
            "calendarmonthdesc string, calendarweekid int, calendarweekdesc string, dayofweeknum int, "
            "dayofweekdesc string, fiscalyearid int, fiscalyeardesc string, fiscalqtrid int, "
            "fiscalqtrdesc string, holidayflag boolean",
    "time": "sk_timeid bigint, timevalue string, hourid int, hourdesc string, minuteid int, "
            "minutedesc string, secondid int, seconddesc string, markethoursflag string, "
            "officehoursflag string",
    "status_type": "st_id string, st_name string",
    "trade_type": "tt_id string, tt_name string, tt_is_sell int, tt_is_mrkt int",
    "batch_date": "batchdate date",
    "audit_data": "dataset string, batchid int, date date, attribute string, value bigint, "
                  "dvalue decimal(15,5)",
}
