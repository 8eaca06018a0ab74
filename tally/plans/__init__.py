"""The analyses, as functions of input DataFrames."""
