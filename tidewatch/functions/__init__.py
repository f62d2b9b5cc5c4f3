"""Column expressions shared by the operators.

Everything here builds native Spark ``Column`` expressions, so it stays inside
whole-stage code generation; nothing is a Python UDF.
"""

from tidewatch.functions.common import *
