"""Queries and batch jobs over a catalog location.

Each query function takes ``(spark, location)``, reads the tables it needs
from ``location`` and returns a lazy DataFrame.  Job functions additionally
take an output location and write their results there.
"""
