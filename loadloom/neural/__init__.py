"""Numerical kernels that Spark tasks run for the three recurrent forecasting models.

MLlib has no recurrent layers, so the per-batch computation is implemented here. Building samples, grouping
them into training runs, averaging weights and scoring are Spark jobs in ``loadloom.operators``.
"""
