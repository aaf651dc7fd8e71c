"""DataFrame-to-DataFrame transformations.

DataFrames are unordered, so order-dependent operators take a unique ``key`` column.
"""
