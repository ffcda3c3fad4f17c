"""Build, store and refresh the star schema: six dimension tables and four fact tables."""
