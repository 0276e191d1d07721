"""Operators that prepare text corpora for training language models.

Each operator takes and returns DataFrames. Unless noted otherwise, it reads only its documented
columns, so additional columns may have any name. Nothing else in the library imports this
package.
"""
