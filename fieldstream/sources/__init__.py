"""Readers and writers for tables, raw payloads, reports, archives, rasters, photos and exports."""
