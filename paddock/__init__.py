"""paddock: a PySpark batch and streaming analytics library for motor-racing results.

It loads dated raw deliveries (circuits, races, constructors, drivers, results,
pit stops, lap times, qualifying) into typed Parquet tables with lineage columns,
applies increments and corrections by replacing only the affected race partitions,
and computes season standings, era-comparable rescoring, all-time rankings and
lap, pit-stop and qualifying analytics with Spark's DataFrame and SQL operators.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
