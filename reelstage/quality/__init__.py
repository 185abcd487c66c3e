"""Data quality reports for the feeds and evaluation of the keyword sentiment rule."""
