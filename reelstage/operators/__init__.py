"""Table operators that take DataFrames and return one, for chaining with ``df.transform``."""
