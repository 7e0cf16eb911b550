"""Readers and writers for the tables, JSON documents and CSV lists of the feed."""
