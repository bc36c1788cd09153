"""Lazy ``DataFrame -> DataFrame`` operators of the four reports."""
