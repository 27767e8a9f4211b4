"""adlens: marketing-campaign analytics as composable Spark DataFrame operators.

The package cleans raw campaign, ad-delivery and conversion data, rolls the
daily facts up to one validated row per campaign (the *campaign master*),
derives eight KPIs, flags and tiers underperformers, and reports on channels,
regions, budgets and monthly trends.  Every operator is a plain
``DataFrame -> DataFrame`` (or ``Column -> Column``) function built from Spark
built-ins, so Catalyst plans the whole job and nothing runs row by row in
Python.
"""

from adlens.config import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
