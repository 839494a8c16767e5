"""adpath: marketing attribution on Spark.

The package turns an app clickstream and a purchases ledger into sessions,
credits every purchase to the campaign and channel that opened its session and
builds revenue and channel reports from the result. Every step is a
``DataFrame -> DataFrame`` function made of Spark built-ins, so Catalyst plans
the whole chain and it runs unchanged on one machine or a cluster.
"""

__version__ = "0.1.0"
