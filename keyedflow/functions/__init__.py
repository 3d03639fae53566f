"""Column expressions shared by the jobs: JSON access, text, time and binary codecs.

All are built from Spark's own functions, so they stay inside the JVM and
whole-stage code generation; none is a Python UDF.
"""
