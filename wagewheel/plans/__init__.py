"""Batch jobs that write data.

Each job takes an input table directory, `source`, and a target `warehouse` directory. Without
a warehouse, it performs a dry run in a temporary directory. Individual job steps take an open
transaction, so that several can be committed atomically.
"""
