"""Matinee: PySpark data pipelines for a movie recommender.

``functions`` contains column expressions, ``operators`` and ``learning`` contain DataFrame transformations, and
``sources`` contains readers and writers. ``plans`` and ``streaming`` combine them into jobs, and ``queries`` runs each
of them against a directory of tables.
"""
