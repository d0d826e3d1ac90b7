"""Preparing text corpora for language-model training, as Spark jobs.

Every operator works on whole texts and whole tables, in any number of
partitions.  ``queries`` applies each of them to the tables of a data folder.
"""
