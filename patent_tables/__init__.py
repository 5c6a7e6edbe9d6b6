"""Patent tables: seed lists and captured patent pages to analysis-ready tables.

Subpackages:

* ``functions`` - column expressions for the text rules;
* ``operators`` - DataFrame operators (pages, seeds, positions, resume,
  store views, analyses);
* ``sources`` - input readers, the batch-committed store, CSV export;
* ``plans`` - jobs taking ``(spark, folder)`` and returning a DataFrame;
* ``streaming`` - Structured Streaming jobs over arriving captures.
"""
