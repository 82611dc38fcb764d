"""Operators that prepare text for training language models: scoring, redaction, de-duplication, mixing, sharding.

Document operators take a DataFrame of documents and return one row per input
row: the columns asked for in a struct named ``doc``, so that no name can clash,
and the operator's own columns beside it.
"""
