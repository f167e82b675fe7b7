"""Operators that turn a raw text corpus into training data for language models.

All operators handle columns the same way: an added column overwrites any input column of the same name, and
extra input columns never affect the result, regardless of their names.
"""

from remitwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)
