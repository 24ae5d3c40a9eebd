"""Research-funding analytics on Spark, covering funded organisations, their projects and open calls."""

__version__ = "0.1.0"
