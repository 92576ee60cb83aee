"""Operations that prepare text corpora for language-model training.

Each module holds one operation on DataFrames: quality rules, line and
near-duplicate removal, personal-data and secret detection, licence scans,
tokenising, packing and embedding de-duplication.  ``queries`` applies them
to the tables of a data folder.  Operators read only the columns they name,
so other columns of the input may have any name.
"""
