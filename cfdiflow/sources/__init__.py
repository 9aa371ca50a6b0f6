"""Sources: the stored tables, uploaded files and catalog text lines."""
