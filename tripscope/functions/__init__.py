"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's own functions, so
it runs inside whole-stage generated code with no Python worker.
"""
