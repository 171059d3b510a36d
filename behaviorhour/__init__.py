"""Hourly user-behavior analytics on Spark.

Raw rows of publish, view and comment actions of users on articles are read
from tables, files or cell exports, decoded and validated, rolled up per user
and per article for each hour, and published as catalog tables or as
0x01-delimited text. Every step is a DataFrame transformation built from
Spark's own expressions, so the work stays distributed and optimizable.
"""

__version__ = "0.1.0"
