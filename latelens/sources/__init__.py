"""Reading the logistics tables and writing outputs."""
