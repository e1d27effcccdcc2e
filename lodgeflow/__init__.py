"""Lodging availability analytics on Spark.

Matches open booking requests against the latest scraped inventory night by
night, rolls the result up into resort and bed-type risk reports, plans and
flattens offer-service lookups, and renders alert digests as data.
"""

__version__ = "0.1.0"
