"""strata: a PySpark lakehouse toolkit for taxi-trip style data.

Raw monthly Parquet deliveries with drifting schemas are conformed to a fixed
contract (bronze), deduplicated and cleaned (silver), projected to a fact and an
hourly calendar dimension (gold), and answered with time-bucketed averages.

Every operator is a plain function over Spark DataFrames. Column names, keys,
formats, locations and the load clock are arguments, so the operators work on
any table that has the shape they need; the taxi-trip contract in
``strata.contract`` is one preset.
"""

__version__ = "0.1.0"
