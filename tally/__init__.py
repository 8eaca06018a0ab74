"""tally: Spark-native batch and streaming analytics over device logs, text corpora and TV scripts.

The package is organised by layer:

* ``tally.sources`` / ``tally.sinks`` read and write files and tables;
* ``tally.functions`` holds column expressions (tokenizers, number parsing, month labels);
* ``tally.operators`` holds reusable DataFrame -> DataFrame operators (keyed top-1,
  size-checked joins, correlations, sketches, graph ranking, versioned stores);
* ``tally.plans`` composes operators into the analyses;
* ``tally.streaming`` keeps some of the analyses current over arriving data;
* ``tally.jobs`` binds the analyses to a folder of Parquet tables and offers
  command-line entry points that write their results.
"""

__version__ = "0.1.0"
