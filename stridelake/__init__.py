"""Activity and sleep analytics on Spark, from CSV drops to validated marts and cohort trends."""

__version__ = "0.2.0"
