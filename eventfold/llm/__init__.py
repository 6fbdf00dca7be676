"""Jobs that prepare text, page and vector collections for training language models.

Each module holds one operator and the job that applies it to the stored
tables. Nothing else in the library imports this subpackage.
"""
