"""knockwise: door-to-door outreach analytics on Spark.

Reports for field campaigns: contact-history exports are merged and loaded,
joined to voter-file people and precinct geography, and turned into map
layers, demographic breakdowns, survey tallies, call lists, CRM activity
summaries and data-quality checks.  Every report is a function from
DataFrames to a lazy DataFrame built from Spark's own operators.
"""

__version__ = "0.1.0"
