"""Ready-made queries over a project's folder of tables.

Each is a function of a session and that folder. Where SQL can state a query's result, the
statement stands beside it, for DuckDB over views named after the tables. The library never runs
it: it is a second, independent definition that the tests hold the query against.
"""
