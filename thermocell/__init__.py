"""thermocell: weather-history enrichment of hotel feeds on Spark.

Readings of weather per geohash cell are averaged per day, kept as a
day-ordered history per cell, and attached to every hotel message of the
same cell -- in full, or as the history stood when the hotel arrived.  The
same operators run as batch jobs over landed tables and as Structured
Streaming queries over the live feeds.
"""

__version__ = "0.1.0"
