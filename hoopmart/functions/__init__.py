"""Helpers that build scalar Spark SQL expressions."""
