"""Batch DataFrame transformations. Each processes all users, movies or requests at once."""
