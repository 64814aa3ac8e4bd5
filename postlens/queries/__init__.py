"""Ready-made queries. Each takes a session and the folder of input tables.

Those that store something also take an `output` folder. The folder `sql` states, for DuckDB, what
each query with an exact result must return; the tests compare the two.
"""
