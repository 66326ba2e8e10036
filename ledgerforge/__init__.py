"""ledgerforge: a brokerage data warehouse load built on Spark DataFrames.

Raw brokerage feeds (an action log of customers and accounts, HR, prospects,
the fixed-width financial newswire, market prices, trades, holdings, cash
postings and watch lists) are staged, cleansed and turned into a dimensional
warehouse of versioned dimensions and facts, with data-quality messages.

Layout:
  sources/    reading feeds, slicing newswire lines, flattening actions
  functions/  column expressions (text cleansing, date keys, labels)
  operators/  reusable DataFrame operators (keys, versions, joins, checks)
  plans/      the warehouse loads and analytic jobs built from operators
  streaming/  Structured Streaming jobs over the same feeds
"""

__version__ = "0.1.0"
