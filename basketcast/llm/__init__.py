"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, operators handle edge cases as follows:

* Null text is treated as an empty string, and text is never truncated, regardless of length.
* Row-wise operators return one result per input row, including duplicate rows and null ids.
* Operators that compare rows with each other drop rows with a null id and deduplicate by id.
* Extra input columns are ignored or passed through; a result column replaces an input column of the same name.
* Empty input produces an empty result with the usual schema.
"""
