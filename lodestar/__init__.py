"""lodestar: log, event and order analytics written as Spark DataFrame jobs.

Subpackages:

- ``functions``: column expressions (tokenizers, date and byte decoders, log parsers).
- ``sources``: readers and writers for text, delimited exports, document stores,
  keyed tables, cell tables and relational tables.
- ``operators``: DataFrame-to-DataFrame jobs, one module per domain.
- ``plans``: end-to-end jobs that read named tables from a folder and return results.
- ``streaming``: Structured Streaming jobs over a message bus.
"""

__version__ = "0.1.0"
