"""Text corpus preprocessing for language model training.

Each module implements one DataFrame-to-DataFrame operator. ``common`` contains shared utilities,
``learning`` handles model fitting, and ``queries`` applies each operator to a folder of tables.

Operators that add columns preserve every input row and column, except that a result column
overwrites an input column of the same name. Null text is always treated as an empty string.
"""
