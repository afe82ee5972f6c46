"""Readers and writers: input tables, the stored catalog, erase lists and workbooks."""
