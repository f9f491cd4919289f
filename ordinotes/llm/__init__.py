"""Jobs that prepare text corpora for training language models.

Each module holds one operator, which takes and returns DataFrames;
``queries`` applies them to the tables of a folder.  Nothing else in the
library imports this subpackage.
"""
