"""I/O for workbooks, raw tables, warehouse layers and scratch space."""
