"""Operators that prepare training text and vectors: filters, de-duplication, tokens and packing.

Functions of this package that run inside tasks are pickled by value, so
executors need numpy, pyarrow and the tokenizer libraries but not this package.
"""

from candlewick.functions.shipping import ship_by_value

ship_by_value(__name__)
