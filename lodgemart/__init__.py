"""A dimensional warehouse for short-term rentals, built and kept current with Spark."""

__version__ = "0.1.0"
