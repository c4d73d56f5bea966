"""Road-accident analytics on Spark: clean, explore, map, model and explain accident reports."""

__version__ = "0.1.0"
