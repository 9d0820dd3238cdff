"""Customer-retention analytics on Spark.

From a marketplace's order, buyer, order-line, payment and review tables the
package builds an order-level fact table and derives repeat-purchase
behaviour, inactivity-based churn, monthly cohort retention, RFM segments,
customer lifetime value, revenue at risk and year-sliced dashboard KPIs.

Every operator is a function of DataFrames that returns a DataFrame built
from Spark built-in expressions, so Catalyst plans it and the work runs on
the executors.
"""

__version__ = "0.1.0"
