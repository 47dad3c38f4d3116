"""DataFrame transformations. ``keys`` names the columns that identify a series.

Raw tables can be arbitrarily skewed, so operators on them only use aggregates that support map-side
partial aggregation. Daily tables hold one row per series and date, which limits a series to 36,525
rows per century regardless of the number of meters or duplicates in the source. Per-series window
functions and model fitting run only on these daily tables.
"""
