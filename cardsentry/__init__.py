"""Card-fraud detection and reporting on Spark, for tables and streams.

Subpackages: ``sources`` (topic records, alarm history), ``functions``
(column expressions), ``operators`` (rules, features, reports), ``plans``
(batch jobs and named entry points) and ``streaming`` (stateful detection,
alarm store, live panels).
"""
