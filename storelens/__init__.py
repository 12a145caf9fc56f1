"""storelens: commerce analytics for an online shop, as Spark DataFrame jobs.

Sub-packages:

- ``sources``: read and flatten the shop's raw feeds (order, product and
  customer documents, hand-kept sheets, the delivery-issue log) and store them.
- ``functions``: column expressions for parsing, product names and contacts.
- ``operators``: DataFrame-to-DataFrame jobs: sales KPIs, customers, identity
  resolution, returns, baskets, stock, forecasts, traffic, geography.
- ``plans``: the named reports and end-to-end jobs, bound to a folder of tables.
- ``streaming``: Structured Streaming twins of the refresh jobs.
"""

__version__ = "0.1.0"
