"""Operations that turn a corpus of documents into language-model training data.

Every operator takes DataFrames and plain parameters and returns DataFrames; ``jobs``
applies them to the tables of a folder.  Nothing else in the library imports this package.
"""
