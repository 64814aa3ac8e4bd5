"""Operators that prepare a text corpus for training language models.

Nothing else in postlens depends on this package. Its operators share a few conventions: null text
is treated as empty, an output column overwrites an input column of the same name, and intermediate
tables are written to `spark.checkpoint.dir` so that they survive executor loss.
"""
