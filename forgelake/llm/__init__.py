"""Text preprocessing operators for language model training. Nothing else in the library depends on them.

Document operators take a DataFrame with a ``text`` column and, if they compare rows, an integer ``doc_id`` column.
Operators that add columns overwrite existing columns of the same name and preserve the rest. Texts are
always loaded in full, so a task needs memory proportional to its longest text.
"""
