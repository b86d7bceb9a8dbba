"""Relational building blocks Spark lacks as one call, composed from DataFrame ops."""
