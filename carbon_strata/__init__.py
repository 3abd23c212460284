"""Profile, stream and cluster annual country-level emissions with Spark."""

__version__ = "0.1.0"
