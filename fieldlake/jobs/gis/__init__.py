"""Register the contents of a scanned GIS database in the data catalog."""
