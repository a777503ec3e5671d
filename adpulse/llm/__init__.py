"""Operators for preparing language-model training corpora.

Each operator module takes DataFrames and has its own interface; `reports`
applies the operators to the `documents` table with production parameters.
"""
