"""DataFrame operators: each takes and returns DataFrames, usable with ``df.transform``."""
