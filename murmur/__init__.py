"""murmur: Spark jobs for review, social and discussion data.

The package is organised by layer:

- ``sources``   readers with declared schemas, and the file sinks the jobs write;
- ``functions`` ``Column -> Column`` building blocks (tokenisers, parsers, rounding);
- ``operators`` ``DataFrame -> DataFrame`` transforms (aggregations, graph steps, TF-IDF);
- ``plans``     whole batch jobs, each a function of ``(spark, data_dir)``;
- ``streaming`` Structured Streaming jobs over a feed of raw tweet messages.
"""

__version__ = "0.1.0"
