"""Text corpus preprocessing for language model training.

Every operator takes and returns DataFrames. Operators that add columns return one row per input
row, including duplicates and rows with null ids, and overwrite input columns of the same name.
Nothing else in the library depends on this subpackage.
"""
