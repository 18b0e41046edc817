"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Unless an operator documents otherwise:

- Null text is treated as an empty string, and an empty input table produces an empty result.
- Operators that add columns preserve every input row, including duplicates, and replace columns of the same name.
- Texts are never split across batches. A task holds a batch of a few megabytes, or a single text if that is larger.
"""
