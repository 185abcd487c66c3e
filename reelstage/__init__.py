"""Spark jobs that stage and analyse a movie retailer's reviews, review logs and purchases."""

__version__ = "0.1.0"
