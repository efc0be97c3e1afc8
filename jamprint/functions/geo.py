"""Great-circle distances and Web Mercator tiles. Coordinates are in degrees."""

EARTH_RADIUS_M = 6_371_000


def has_coordinates(lon: str = "Coordx", lat: str = "Coordy") -> str:
    """Check that neither coordinate is null or NaN."""
    return f"(nanvl({lon}, NULL) IS NOT NULL AND nanvl({lat}, NULL) IS NOT NULL)"


def is_in_mercator_bounds(lon: str = "Coordx", lat: str = "Coordy") -> str:
    """Check whether the point is within the Web Mercator bounds."""
    return f"(abs({lon}) < 180 AND abs({lat}) < 85)"


def great_circle_m(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Return the haversine distance in metres. Coordinates must not be null or NaN."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return f"({2 * EARTH_RADIUS_M} * asin(sqrt(least(1D, greatest(0D, {haversine})))))"


def cartesian_m(lon: str = "Coordx", lat: str = "Coordy") -> tuple[str, str, str]:
    """Convert to Earth-centred (x, y, z) in metres, avoiding pole and antimeridian edge cases."""
    xy_radius = f"{EARTH_RADIUS_M} * cos(radians({lat}))"
    return (
        f"{xy_radius} * cos(radians({lon}))",
        f"{xy_radius} * sin(radians({lon}))",
        f"{EARTH_RADIUS_M} * sin(radians({lat}))",
    )


def tile_x(lon: str, zoom: int | str) -> str:
    """Return the map tile's x index for a longitude."""
    return f"CAST(floor(({lon} + 180) / 360 * pow(2, {zoom})) AS INT)"


def tile_y(lat: str, zoom: int | str) -> str:
    """Return the map tile's y index for a latitude, counted from the north."""
    return f"CAST(floor((1 - asinh(tan(radians({lat}))) / pi()) / 2 * pow(2, {zoom})) AS INT)"
