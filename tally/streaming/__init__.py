"""Structured Streaming versions of the analyses that must stay current as data arrives.

Each stream keeps its progress and aggregation state in a checkpoint folder and writes every
micro-batch's changed rows to a changelog table partitioned by batch id; replaying a batch
after a failure overwrites its own partition, so a restart neither loses nor double counts.
"""
