"""Convert snapshots of a scholarly catalogue into relational tables with Spark and analyse them."""

__version__ = "0.1.0"
