"""Column expressions for cleaning, labelling and exact arithmetic, using only Spark built-ins.

Building a Column takes one JVM call per operation, so large static expressions are cached, both
here and in the model package.
"""
