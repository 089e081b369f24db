"""parcelspark: land-bank property analytics on Apache Spark.

The library turns a land bank's raw records (a parcel load batch, county
parcels and assessments, district boundary layers, the property inventory,
buyer applications, photos and stored service responses) into import sheets,
reports and exports.  Every job is a Spark DataFrame plan: the heavy work
(joins, grouping, spatial matching, geometry maths) runs as built-in Spark
expressions on executors, and only small per-batch helpers run in Python.
"""

__version__ = "0.1.0"
