"""Removal of repeated passages using a distributed suffix sort."""
