"""adpulse: Spark jobs that report on a mobile offer network's logs.

The package measures how persona targeting accepts or rejects offers, what the
targeted offers earn (impressions, conversions, spend, CVR, eCPM), how A/B arms
and user types split, and profiles apps, currencies and publisher user ids.
Every report is a DataFrame plan over the raw log tables; Spark plans and runs it.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
