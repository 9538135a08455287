"""tessera: composable Spark DataFrame operators and jobs for text, post, series and model analytics.

Every operator is a plain function from DataFrame(s) and column names to a DataFrame, so that
operators compose with ``df.transform``. Jobs in ``tessera.plans`` bind operators to input tables
read from a folder of Parquet files and return the result DataFrame.
"""

__all__ = ["session"]
