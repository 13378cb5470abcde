"""Advertising and customer-feedback analytics on Spark.

Loads and audits campaign, daily performance and review tables; computes
return on ad spend, funnel rates, trends and product satisfaction in exact
decimal arithmetic; labels review texts with a chat model through a
resumable, distributed job; and keeps report feeds current, in batch or as
streams. Every operation is a DataFrame function on built-in Spark.
"""

from pyspark import cloudpickle as _cloudpickle

# Functions and model clients of this package run inside Python workers. They
# are pickled by value, so the workers need not have the package installed.
_cloudpickle.register_pickle_by_value(__import__(__name__))
