"""Jobs that turn a text corpus into training data for language models.

Each module is one job: a DataFrame function with its own parameters, and a
function of ``(spark, data_dir)`` that applies it to the tables of a folder.
"""
