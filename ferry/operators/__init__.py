"""DataFrame-to-DataFrame operators, grouped by the data they work on.

``records``: agreement among the rows of a directory of feed files.
``reconcile``: key lists against a document collection.
``collection``: summaries, samples, merges and comparisons of the collection.
``messages``: parsing, compaction and checks of a message topic.
``words``: token counts over text lines.
``validation``: id, year and type checks before loading.
``sqlview``: questions put to a table as SQL text.
``identity``: vehicle ids linked through shared plates.
"""
