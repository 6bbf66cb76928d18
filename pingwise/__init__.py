"""pingwise: location analytics on Spark.

GPS pings are matched to their nearest shop, turned into enriched events and
summarised into rollups, time series, user activity and shop trends. The
package also maintains a shop catalogue from map-data fetches, reuses
personalised messages, and analyses operational metrics and logs.

Every operator is a ``DataFrame -> DataFrame`` function shared by batch and
streaming jobs; ``pingwise.jobs`` wires them to tables stored as Parquet.
"""

__version__ = "0.1.0"
