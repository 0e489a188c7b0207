"""Readers of delivered daily order documents: loose JSON files and ZIP archives."""
