"""Operators that prepare a text corpus for training language models.

Each takes a documents DataFrame with an integer ``doc_id`` and a string ``text``. Both are nullable, IDs need not be
unique, and other columns may have any name. See each operator's docstring for how it handles nulls and duplicates.
"""

from casemill.session import register_module_by_value

register_module_by_value(__name__)
