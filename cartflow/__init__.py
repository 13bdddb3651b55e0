"""Cart abandonment analytics and recovery on Spark."""

__version__ = "0.1.0"
