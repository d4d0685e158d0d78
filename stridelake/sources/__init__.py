"""Data sources and sinks: CSV text, folders, the lake and warehouse tables."""
