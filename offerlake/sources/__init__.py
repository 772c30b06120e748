"""Readers for the raw inputs: offer history, landed result pages, postal lookup, search keys."""
