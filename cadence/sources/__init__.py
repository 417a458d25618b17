"""Readers and writers for the catalogue tables, CSV reports, message logs and sensor stores."""
