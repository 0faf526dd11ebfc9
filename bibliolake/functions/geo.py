"""Geographic distance functions."""

from __future__ import annotations

EARTH_RADIUS_KM = 6371


def great_circle_km(a: str, b: str) -> str:
    """Return the haversine distance between two ``latitude``/``longitude`` structs in degrees."""

    def haversine(coordinate: str) -> str:
        return f"pow(sin(radians({b}.{coordinate} - {a}.{coordinate}) / 2), 2)"

    cosines = f"cos(radians({a}.latitude)) * cos(radians({b}.latitude))"
    half_chord = f"sqrt({haversine('latitude')} + {cosines} * {haversine('longitude')})"
    return f"(2 * {EARTH_RADIUS_KM} * asin(least({half_chord}, 1D)))"
