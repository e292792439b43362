"""Preparation of training text: filtering, deduplication, mixing, archiving and sharding of documents.

Every module holds one operator with a general interface and the thin job that
applies it to the tables of a data folder.  Nothing outside this package
imports it.
"""
