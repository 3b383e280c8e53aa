"""Job entry points. Each plan takes a SparkSession and a table folder and returns a DataFrame.

A plan never modifies its input folder. Plans that write use a new folder under the session's
checkpoint folder and return rows read back from there. Numeric result types are normalized: integers
are cast to bigint, and decimals are cast to double only after all arithmetic and rounding.
"""
