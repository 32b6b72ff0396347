"""seekframe: search and maintain keyed document collections held in Spark tables.

A collection is a DataFrame (or a saved table) with a key and some text
fields. The library offers the conditions a search box needs (term, prefix,
wildcard, regexp, range, match, phrase, multi-field, query string, match-all)
combined with must / should / must-not logic, BM25 ranking, sorting, paging,
hit totals, highlighting and multi-search, plus lookups by id, whole-document
saves, bulk upserts, partial updates, deletes, replay of a bulk write log
(batch, resumable and streaming) and catalog management.

Everything is expressed with Spark's built-in DataFrame expressions so that
Catalyst plans the work and it runs on any cluster size.
"""

__version__ = "0.1.0"
