"""Exact nearest-POI search for catalogs of any size."""
