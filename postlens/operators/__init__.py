"""The analyses, as lazy DataFrame functions."""
