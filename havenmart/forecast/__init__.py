"""Next-year incident forecasting: feature engineering, training, evaluation and explanation.

A series is the yearly incident count of one country or one city. Every function takes the
columns that identify a series as ``keys``. A series has one row per year regardless of incident
volume, so each series is small and the workload scales with the number of series.
"""
