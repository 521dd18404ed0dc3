"""Readers and writers: the raw feeds, their file formats, and the stored warehouse tables."""
