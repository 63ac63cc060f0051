"""Operators for preparing language-model training data.

Each module holds one operator with a DataFrame interface; ``queries`` applies
them to the corpus tables.  Nothing outside this package imports it.
"""

from tunestar.session import ship_python_code

# Tasks bring this package's functions along, so workers need not have it installed.
ship_python_code()
