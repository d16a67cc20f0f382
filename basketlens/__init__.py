"""basketlens: retail analytics on Spark DataFrames.

Raw shop tables (customers, products, orders, order lines, reviews, web
sessions), a legacy CRM export and a supplier catalog go in; cleaned tables,
revenue and margin reports, time series, RFM segments, item-to-item
recommendations, trend forecasts and stockout risk come out.

Modules:
    sources    declared schemas, table readers and writers
    functions  column-level helpers (money, text, dates, statistics)
    operators  DataFrame -> DataFrame building blocks, one per report
    plans      phases and jobs that read tables from a folder and run operators
    streaming  Structured Streaming versions of the incremental feeds
"""

__version__ = "0.1.0"
