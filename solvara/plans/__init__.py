"""Built-in analyses. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Analyses that persist intermediate results take a ``work_dir`` and resume from any earlier output in it.
By default they use a new directory in the cluster's shared scratch space. Analyses that balance the
classes take a target ``recall`` for approximate nearest-neighbour search; without one the search is exact.
"""
