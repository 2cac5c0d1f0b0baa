"""DataFrame transformations.

A *corpus* has the columns `doc` and `text`, and a document may span any number of rows.
*Postings* have one row per word and document containing it: (word, doc, occurrences).
Strings are compared by their UTF-8 bytes, and ties are broken in ascending string order.
"""
