"""Readers for files in place: delimited dialects, JSON-array documents, record
delimiters, header-mapped columns, directory listings and tables over folders."""
