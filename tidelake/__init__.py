"""tidelake: a batch lake pipeline on Spark's DataFrame, SQL, MLlib and Structured Streaming APIs.

Raw country, case and vaccination reports are ingested from files and relational
tables into versioned Parquet tables, joined into one wide country-by-location-by-day
table, cleaned, clustered with k-means to set anomalous rows apart, and exported as
documents. Every step is a DataFrame plan that Spark partitions and shuffles; the
library adds only the conventions Spark does not have (table versions, restartable
runs, cluster ranking).
"""

__version__ = "0.1.0"
