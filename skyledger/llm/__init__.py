"""Operators that transform a DataFrame of documents into LLM training data.

The input has ``doc_id`` and ``text`` columns. Operators select only the columns they need, so extra
columns never cause name collisions. All operators treat null text as an empty string, process
texts without truncation, and return no rows for empty input.
"""

from skyledger.session import register_pickle_by_value

register_pickle_by_value(__name__)
