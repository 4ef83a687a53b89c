"""cartlens: retail customer analytics on PySpark.

Feeds are cleaned and loaded batch by batch into a star schema (``plans.etl``),
and the reports, RFM segmentation and churn model read it (``plans.jobs``).
"""
