"""The two sentiment models, each fitted, saved, loaded and applied as one unit."""
