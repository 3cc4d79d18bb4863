"""Incremental versions of the airport and delay jobs over arriving files."""
