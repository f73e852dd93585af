"""Readers and writers: tables, collections, raw text files, stores and scratch space."""
