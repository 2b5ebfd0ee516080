"""Preparing text corpora for language-model training, as Spark jobs.

Each module is one operator over a table of documents (``doc_id``, ``text``):
quality rules, best-fit packing, near-duplicate fingerprints, token files, main
text of web pages, benchmark decontamination, toxicity, language, token counts
and repeated lines.  ``queries`` applies each of them to a data folder.
"""
