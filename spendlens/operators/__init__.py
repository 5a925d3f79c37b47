"""Lazy DataFrame operators of the feed: conform, audit, roll up, rank, label,
learn and evaluate. None of them starts a Spark job unless its docstring says so."""
