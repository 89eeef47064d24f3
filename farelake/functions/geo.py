"""Distances and grid cells on the sphere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def _haversine(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    def half(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(a - b) / 2), F.lit(2))
    return F.least(half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2), F.lit(1.0))


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two positions in degrees."""
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(_haversine(lat1, lon1, lat2, lon2)))


def chord(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Straight distance through a sphere of radius 1; it grows with the great-circle distance."""
    return 2 * F.sqrt(_haversine(lat1, lon1, lat2, lon2))


def cell(lat: Column, lon: Column, size: float) -> list[Column]:
    """The cube of edge ``size`` that holds a position on the sphere of radius 1.

    Cubes in space have neighbours on all sides, also across the date line
    and at the poles.
    """
    lat, lon = F.radians(lat), F.radians(lon)
    return [F.floor(c / size) for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
