"""Readers for the exports and workbooks, and writers for the reports."""
