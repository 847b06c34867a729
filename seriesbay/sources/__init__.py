"""Readers for warehouse folders and landed response files."""
