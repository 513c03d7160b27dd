"""Statistical models of ratings, tips and rewards, fitted on the cluster.

Each query takes the `location` of a warehouse or of a folder of tables.
"""
