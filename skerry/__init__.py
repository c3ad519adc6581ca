"""Spark jobs that turn landed public-data feeds into tidy time series and panels."""

__version__ = "0.1.0"
