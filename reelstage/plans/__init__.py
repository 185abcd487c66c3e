"""Batch jobs that load raw reviews, logs and purchases into staged tables."""
