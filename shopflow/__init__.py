"""shopflow: shopping-behaviour analytics on Spark.

Loads click / favourite / cart / purchase logs, cleans them, and computes
traffic, funnels, retention, repurchase, RFM, item and category rankings,
dashboard tables, recommendations and streaming aggregates, all as
DataFrame-in, DataFrame-out operators that Catalyst plans and Spark runs.
"""

__version__ = "0.1.0"
