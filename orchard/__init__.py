"""orchard: recommendation, order-history, text and stream analytics on Spark DataFrames.

Every operator takes and returns ``pyspark.sql.DataFrame`` objects and leaves physical
planning to Catalyst. Sub-packages:

- ``orchard.sources``   table, text and message-log readers and writers
- ``orchard.functions`` column expressions (number parsing, keys, JSON decoding)
- ``orchard.operators`` the analytics: recommender, basket features, text, models, offsets
- ``orchard.streaming`` Structured Streaming jobs built from the same operators
- ``orchard.plans``     ready-made jobs of the form ``job(spark, data_dir) -> DataFrame``
"""

__version__ = "0.1.0"
