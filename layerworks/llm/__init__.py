"""Preparing training text: deduplication, decontamination, quality, licences, secrets, mixing.

Operators take a DataFrame of documents (``doc_id``, ``text`` and whatever else it carries) and
read only the columns they name.  :mod:`layerworks.llm.queries` applies each to the tables of a
folder.
"""
