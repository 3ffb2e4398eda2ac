"""meteoflux: batch and streaming analytics for hourly temperature observations on Spark.

The library cleans raw readings, rolls them up per location and fetch day, derives trends,
checks data quality and publishes marts. Every operator is a DataFrame-to-DataFrame function,
so a plan stays one Catalyst tree until a sink or a report forces an action.
"""

__version__ = "0.1.0"
