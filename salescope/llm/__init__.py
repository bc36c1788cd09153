"""Operators for preparing language-model training text on Spark.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
``queries`` applies them to the corpus tables. Inner loops run in numpy on the
Arrow batches that Spark hands to its tasks, so texts are never turned into
one Python object per word.
"""
