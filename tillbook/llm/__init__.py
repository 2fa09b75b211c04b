"""Text corpus preprocessing for language model training.

Each operator documents its required input columns, usually ``doc_id`` and ``text``. Extra columns
are allowed. Operators that add columns preserve the existing ones, except that an added column
overwrites an input column of the same name.
"""
