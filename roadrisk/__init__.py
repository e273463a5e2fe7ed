"""roadrisk: highway-accident analytics on Spark.

Raw accident report lines are cleaned and typed into a trusted layer, enriched
into an analytics layer, rolled up to road segments, profiled, clustered,
classified by risk and turned into a priority list, all as DataFrame jobs.
"""

__version__ = "0.1.0"
