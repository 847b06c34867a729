"""Operators for preparing text corpora: each works on whole tables of documents or pages."""
