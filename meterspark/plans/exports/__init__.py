"""Jobs that process the export files households download from their providers."""
