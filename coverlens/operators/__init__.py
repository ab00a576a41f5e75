"""Relational building blocks shared by the reports: lookups, hierarchy walks, pivots and more."""
