"""tickprep: Spark jobs that prepare daily market data and measure how much outliers matter.

The library turns landed feed replies, HTML listing pages, CSV lines and
Parquet tables into typed, validated tables; profiles and cleans them
(median filling, sparse-column removal, min-max scaling); flags outliers by
IQR or z-score and filters or winsorizes them; and compares summary
statistics and least-squares fits across those treatments.  Every operator
is a function from DataFrame to DataFrame that chains with
``DataFrame.transform`` and runs on Spark at any scale.
"""

__version__ = "0.1.0"
