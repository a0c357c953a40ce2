"""Readers for the input tables, text point files and image directories."""
