"""layerworks: a layered (bronze / silver / gold) lakehouse toolkit on stock Apache Spark.

Raw feeds land in bronze tables with lineage, are cleaned into typed silver tables by
declarative column rules, and are aggregated into gold business summaries.  Every layer can be
profiled and scored for data quality, and tables are maintained (compaction, multi-column
clustering, statistics, retention) as ordinary Spark jobs over Parquet directories.

Subpackages:
    functions   column expressions (parsing, casting, text standardisation)
    operators   DataFrame -> DataFrame building blocks (cleaning, marts, quality, maintenance)
    sources     reading and writing layer tables (schema evolution, staged overwrites)
    plans       end-to-end layer jobs and the command-line runner
    streaming   Structured Streaming versions of ingestion and summaries
"""

__version__ = "1.0.0"
