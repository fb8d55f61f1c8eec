"""Spark jobs for wide panels of yearly development indicators.

Source files land in a raw zone, are cleaned into a trusted zone and are refined into one row per
country. Reports, models and streaming jobs build on these zones.
"""

__version__ = "0.1.0"
