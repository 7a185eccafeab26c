"""orderlens: order and customer analytics on Spark.

Raw shop tables (customers, orders, payments, change feeds, order lines,
catalogue and click stream) go in; a staged layer, a customer dimension,
an order fact, business reports, data checks and streaming jobs come out.
Every operator is a plain function from DataFrames to a DataFrame built
from Spark's own expressions, so Catalyst plans and distributes the work.
"""

from orderlens.settings import Settings

__all__ = ["Settings"]
