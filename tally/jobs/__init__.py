"""Entry points binding the analyses to a folder of Parquet tables.

Every function named after a query takes ``(spark, tables)`` where ``tables`` is a folder holding
``sensor_lines.parquet``, ``corpus_lines.parquet``, ``show_episodes.parquet``,
``show_characters.parquet``, ``script_lines.parquet`` and ``happiness_lexicon.parquet``, and
returns the result DataFrame. Some start Spark jobs before they return, to write intermediate tables. The ``run_*`` functions are whole jobs that
read their inputs from paths and write their outputs.
"""
