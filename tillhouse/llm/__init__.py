"""Operators that prepare a text corpus for language model training.

Input tables have ``doc_id`` and ``text`` columns, and some operators also read ``lang`` and ``source``. Unless an
operator's docstring says otherwise:

* null text is treated as an empty string, and a null language or source is treated as a distinct value;
* reports return one row per input row, including duplicate rows and rows with null or duplicate IDs;
* empty input produces an empty result with the usual schema;
* extra columns are ignored by reports and passed through unchanged by filters, regardless of their names. A column
  is overwritten only if it has the same name as a documented output column.
"""
