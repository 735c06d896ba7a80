"""ledgerloom: retail point-of-sale ledger analytics on Spark.

Pricing with exact decimal tax proration, posting of sales and refunds,
stock movements, cart replay and holds, data-quality checks and the
manager reports, all as DataFrame operators over whole tables.
"""

__version__ = "0.1.0"
