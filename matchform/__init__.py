"""Football results analytics on Spark.

Turns match results into per-team histories, recent-form and season league
tables with a composite rating; extracts upcoming fixtures from stored web
pages; reconciles team spellings; and produces rated fixture boards, team
comparisons and match-total forecasts for any number of divisions in one plan.
"""

__version__ = "0.1.0"
