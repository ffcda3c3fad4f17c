"""Cross-table consistency checks for errors that key and type constraints cannot catch."""
