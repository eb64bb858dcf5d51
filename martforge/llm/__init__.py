"""Operations on text corpora for language-model training data.

Every operator takes and returns Spark DataFrames. The retail mart does not use this package;
it borrows only the mart's session helpers.
"""
