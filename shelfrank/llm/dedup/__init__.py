"""Near-duplicate detection with banded MinHash and odd sketches."""
