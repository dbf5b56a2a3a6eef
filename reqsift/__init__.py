"""Attack analytics for captured HTTP requests, built on Spark."""

__version__ = "0.1.0"
