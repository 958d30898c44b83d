"""Generic DataFrame transformations with no tweet-specific logic."""
