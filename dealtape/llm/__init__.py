"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Reporting
operators return `doc_id` plus their own output columns and ignore all other input columns.
Filtering and rewriting operators preserve the input columns, whatever their names. Null text is
treated as empty, invalid UTF-8 is replaced with U+FFFD, text is never truncated, and empty input
produces empty output. Several operators scan their input more than once, so it must be
deterministic.

`jobs` runs each operator on a directory of tables. The rest of the library does not depend on this
package.
"""

from dealtape.session import register_pickle_by_value

register_pickle_by_value(__name__)
