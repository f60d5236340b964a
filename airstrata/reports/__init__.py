"""Dashboard metrics computed from the silver tables.

Reports take either station hours or ``readings`` (flattened records). Unless stated
otherwise, AQI metrics use only rows with a valid AQI, including duplicates.

Every report aggregates before applying a window function, so window partition size is
bounded by the calendar or a small set of categories, never by the input row count.
"""
