"""Operators that turn a raw text corpus into training data for language models.

All operators follow the same conventions. Null text is treated as an empty string unless documented otherwise.
An output column replaces an input column of the same name. Results depend on the rows and the seed,
never on input order or partitioning. Intermediate tables are written to the session's shared
checkpoint directory, so losing an executor requires retrying only its running tasks.
"""
