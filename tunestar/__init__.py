"""tunestar: a Spark-native warehouse and analytics library for music-listening data.

The library loads raw JSON listening logs and song catalogues into typed staging
tables, builds a star schema (one songplay fact and user, song, artist and time
dimensions), audits it, and answers reporting, activity, catalogue-quality,
streaming and modelling questions over it.  Everything is expressed with the
DataFrame / SQL API so that Catalyst plans the work and it scales with the
cluster.
"""

__version__ = "0.1.0"
